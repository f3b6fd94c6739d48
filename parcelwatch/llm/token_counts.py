"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list with one symbol per byte. A heap holds the mergeable adjacent pairs, lowest rank
first, with ties broken by leftmost position. The token count is the initial symbol count minus the number of merges,
which takes O(n log n) time even for a word of a million bytes.
"""

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelwatch.llm.arrays import segment_sums
from parcelwatch.llm.runtime import sliced_udf, sanitize_text
from parcelwatch.llm.vocabulary import Merges, Vocabulary

# Each worker has a two-generation cache of token counts. These set the words per generation and the maximum word size.
REMEMBERED_WORDS = 300_000
MAX_CACHED_WORD_BYTES = 40

MERGED_SENTINEL = -1


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each ``text``, in one pass without a shuffle.

    Null or empty text has zero tokens. A special token in the text counts as one, and no BOS or EOS tokens are
    added. Duplicate rows are preserved, and no other column is read.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))
    count_udf = sliced_udf(
        docs.sparkSession, lambda texts: pa.array(counter.value.count(texts)), "long"
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text()))


class TokenCounter:
    """Counts tokens per text, caching per-word counts so that BPE merges run only on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self._vocabulary.pretokenizer.split(texts)
        if len(self._recent) > REMEMBERED_WORDS:
            self._recent, self._older = {}, self._recent
        get_cached = self._recent.get
        counts = [
            get_cached(word) or self._count_word(word)
            for word in words.distinct.to_numpy(zero_copy_only=False)
        ]
        return segment_sums(np.array(counts, np.int64)[words.choices], words.offsets)

    def _count_word(self, word: bytes) -> int:
        vocabulary = self._vocabulary
        if word in vocabulary.added:
            return 1
        count = self._older.get(word) or len(word) - merge_symbols(
            vocabulary.symbols(word), vocabulary.merges
        )
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self._recent[word] = count
        return count


def merge_symbols(symbols: list[int], merges: Merges) -> int:
    """Apply all merges in place, setting each pair's right symbol to ``MERGED_SENTINEL``. Return the merge count."""
    size, get_merge = len(symbols), merges.get
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = [
        merge[0] * size + pos
        for pos, merge in enumerate(map(get_merge, zip(symbols, symbols[1:])))
        if merge
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, pos = divmod(heappop(heap), size)
        right = next_pos[pos]
        merge = right < size and get_merge((symbols[pos], symbols[right]))
        if not merge or merge[0] != rank:
            continue  # Stale heap entry: an earlier merge consumed one of the two symbols.
        symbols[pos], symbols[right] = merge[1], MERGED_SENTINEL
        n_merges += 1
        left, right = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[right] = right, pos
        if left >= 0 and (merge := get_merge((symbols[left], symbols[pos]))):
            heappush(heap, merge[0] * size + left)
        if right < size and (merge := get_merge((symbols[pos], symbols[right]))):
            heappush(heap, merge[0] * size + pos)
    return n_merges
