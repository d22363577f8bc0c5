"""A minimal acyclic finite-state transducer from byte strings to id lists, stored in a flat file.

Words with a common prefix share their initial arcs, which emit the common prefix of their ids.
Equivalent states, which map the same suffixes to the same ids, are stored once, so words also share
their final arcs. Every word ends with an arc labelled ``END``, which emits any remaining ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from airgrade.llm import arrays

END = 256
_LABELS = END + 1


@dataclass(frozen=True)
class Transducer:
    """Arc ``i`` has key ``state * 257 + label`` and emits ``outputs[bounds[i] : bounds[i + 1]]``.

    Keys are sorted, and the highest-numbered state is the start state.
    """

    keys: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Transducer:
        """Build from distinct words, freezing each state once no later word can pass through it."""
        state_ids: dict[tuple, int] = {(): 0}
        # The finished (label, ids, target) arcs of each state on the most recent word's path.
        path: list[list[tuple]] = [[]]
        previous_word = b""

        def freeze_below(depth: int) -> None:
            while len(path) > depth + 1:
                arcs = path.pop()
                output_prefix = commonprefix([ids for _, ids, _ in arcs])
                state = tuple(
                    (label, ids[len(output_prefix) :], target)
                    for label, ids, target in arcs
                )
                state_id = state_ids.setdefault(state, len(state_ids))
                path[-1].append((previous_word[len(path) - 1], output_prefix, state_id))

        for word, ids in sorted(entries):
            freeze_below(len(commonprefix([previous_word, word])))
            path.extend([] for _ in range(len(word) + 1 - len(path)))
            path[-1].append((END, tuple(ids), 0))
            previous_word = word
        freeze_below(0)

        keys, targets, arc_outputs = [], [], []
        for state_id, state in enumerate([*state_ids, path[0]]):
            for label, ids, target in sorted(state):
                keys.append(state_id * _LABELS + label)
                targets.append(target)
                arc_outputs.append(ids)
        outputs = [token for ids in arc_outputs for token in ids]
        columns = (
            keys,
            targets,
            arrays.offsets([len(ids) for ids in arc_outputs]),
            outputs,
        )
        return cls(*(np.array(column, np.int64) for column in columns))

    def to_bytes(self) -> bytes:
        columns = ([len(self.keys)], self.keys, self.targets, self.bounds, self.outputs)
        return np.concatenate(columns).astype("<i8").tobytes()

    @classmethod
    def open(cls, path: str) -> Transducer:
        """Memory-map a local file from ``to_bytes``, so all workers on a machine share one copy."""
        mapped = np.asarray(np.memmap(path, "<i8", mode="r"))
        n_arcs = int(mapped[0])
        return cls(*np.split(mapped[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    def lookup(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return each word's ids, or null if it is unknown. Traversal is vectorized across words."""
        if not len(self.keys) or not len(words):
            return pa.nulls(len(words), pa.list_(pa.int32()))
        data, lengths = arrays.binary_parts(words)
        labels = np.frombuffer(data, np.uint8).astype(np.int16)
        labels = np.insert(labels, arrays.offsets(lengths)[1:], END)
        word_idx = np.arange(len(words))
        position = arrays.offsets(lengths + 1)[:-1]
        state = np.full(len(words), self.keys[-1] // _LABELS)
        is_known = np.zeros(len(words), bool)
        emitting_arcs = []
        while len(word_idx):
            label = labels[position]
            arc_key = state * _LABELS + label
            arc = np.minimum(np.searchsorted(self.keys, arc_key), len(self.keys) - 1)
            has_arc = self.keys[arc] == arc_key
            has_output = has_arc & (self.bounds[arc + 1] > self.bounds[arc])
            emitting_arcs.append(np.stack([word_idx[has_output], arc[has_output]]))
            is_known[word_idx[has_arc & (label == END)]] = True
            is_active = has_arc & (label != END)
            word_idx = word_idx[is_active]
            position = position[is_active] + 1
            state = self.targets[arc[is_active]]

        word_idx, arc = np.concatenate(emitting_arcs, axis=1)
        counts = self.bounds[arc + 1] - self.bounds[arc]
        order = np.argsort(word_idx, kind="stable")
        ids = self.outputs[
            arrays.concat_ranges(self.bounds[arc[order]], counts[order])
        ].astype(np.int32)
        ids_per_word = arrays.list_array(
            ids, np.bincount(word_idx, counts, len(words)).astype(np.int64)
        )
        return ids_per_word.take(pa.array(np.arange(len(words)), mask=~is_known))
