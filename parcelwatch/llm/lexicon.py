"""A minimal acyclic finite-state transducer from words to token ids, stored in a single memory-mapped file.

Each id is emitted on the earliest arc where all words using that arc share it. States with identical arcs and outputs
are then merged, so words share suffixes as well as prefixes (Mihov and Maurel, "Direct construction of
minimal acyclic subsequential transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from parcelwatch.llm.arrays import (
    get_string_buffers,
    find_sorted_indices,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)

# An arc label is one of the 256 byte values or the end-of-word marker.
_END, _LABELS = 256, 257

_Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping of words to token ids into the binary lexicon format.

    The format is a sequence of little-endian 64-bit integers: the start state, the number of arcs, the arc keys
    (``state * 257 + label``, ascending), the arc targets, the output offsets, and the outputs.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            words, lambda entry: entry[0][depth] if depth < len(entry[0]) else _END
        ):
            subtree = list(group)
            prefix = (
                commonprefix([ids for _, ids in subtree])
                if len(subtree) > 1
                else subtree[0][1]
            )
            arcs.append(
                (
                    label,
                    prefix[n_emitted:],
                    (
                        0
                        if label == _END
                        else build_state(subtree, depth + 1, len(prefix))
                    ),
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * _LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    outputs = [output for arcs in states for _, output, _ in arcs]
    targets = [target for arcs in states for _, _, target in arcs]
    offsets = sizes_to_offsets([len(output) for output in outputs])
    return np.fromiter(
        chain([start_state, len(keys)], keys, targets, offsets, *outputs), "<i8"
    ).tobytes()


class Lexicon:
    """A compiled lexicon file, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i8", "r"))
        self._start, self.n_arcs = data[:2]
        section_offsets = [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            data[2:], section_offsets
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and their token ids. Traversal is vectorised over words, one byte per step."""
        data, offsets = get_string_buffers(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END)
        starts = offsets[:-1] + np.arange(len(words))
        sizes = np.diff(offsets) + 1

        matched_arcs = np.full(len(labels), -1)
        positions = starts
        states = np.full(len(words), self._start)
        while len(positions):
            matched_arcs[positions] = arcs = find_sorted_indices(
                self._keys, states * _LABELS + labels[positions]
            )
            is_active = (arcs >= 0) & (labels[positions] != _END)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        is_known = matched_arcs[starts + sizes - 1] >= 0
        paths = matched_arcs[concat_ranges(starts[is_known], sizes[is_known])]
        output_sizes = self._offsets[paths + 1] - self._offsets[paths]
        ids = self._outputs[concat_ranges(self._offsets[paths], output_sizes)].astype(
            np.int32
        )
        return is_known, list_array(
            ids, sizes_to_offsets(output_sizes)[sizes_to_offsets(sizes[is_known])]
        )
