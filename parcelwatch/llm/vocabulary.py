"""Load the tokens and merges of a byte-level BPE tokenizer from a Hugging Face ``tokenizers`` file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

from parcelwatch.llm.pretokenizer import BYTE_TO_UNICODE, Pretokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

Merges = dict[tuple[int, int], tuple[int, int]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer represented as bytes and token ids. Its size depends on the tokenizer file, not the corpus.

    Attributes:
        tokens: The token string for each id.
        inner_ids: The initial token id for each byte in a non-final position of a word.
        final_ids: The initial token id for each byte at the end of a word.
        merges: Maps a pair of ids to its merge rank and merged token id.
        added: Maps added tokens, which are a single token wherever they occur, to their ids.
        decodes_bytes: Whether decoding restores the bytes. If not, it joins the token strings with spaces.
    """

    pretokenizer: Pretokenizer
    tokens: list[str]
    inner_ids: list[int]
    final_ids: list[int]
    merges: Merges
    added: dict[bytes, int]
    decodes_bytes: bool

    def symbols(self, word: bytes) -> list[int]:
        """Return a word's initial symbols before any merges, one per byte."""
        symbols = list(map(self.inner_ids.__getitem__, word))
        symbols[-1] = self.final_ids[word[-1]]
        return symbols


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file on the driver. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Raises:
        ValueError: If the tokenizer uses an option that would make its results differ from the library's.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_bytes()
    )
    model = config["model"]
    decoder = (config["decoder"] or {}).get("type")
    if model["type"] != "BPE" or "ByteLevel" not in str(config["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _ADDED_TOKEN_OPTIONS
        for token in config["added_tokens"]
        if token[option]
    ]
    unsupported += [decoder] if decoder not in (None, "ByteLevel") else []
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )

    token_to_id = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | added_tokens).items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return Vocabulary(
        pretokenizer=Pretokenizer(
            config["normalizer"], config["pre_tokenizer"], list(added_tokens)
        ),
        tokens=[
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ],
        inner_ids=[token_to_id[char] for char in BYTE_TO_UNICODE],
        final_ids=[token_to_id[char + word_suffix] for char in BYTE_TO_UNICODE],
        merges={
            (token_to_id[left], token_to_id[right]): (rank, token_to_id[left + right])
            for rank, (left, right) in enumerate(pairs)
        },
        added={token.encode(): token_id for token, token_id in added_tokens.items()},
        decodes_bytes=decoder == "ByteLevel",
    )
