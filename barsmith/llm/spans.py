"""Represent, merge and remove half-open spans within a chunk of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barsmith.llm import arrays

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


class Spans(NamedTuple):
    """Span i covers ``starts[i]:stops[i]`` of the text in row ``rows[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans and return them sorted by row and start."""
        order = np.lexsort((self.starts, self.rows))
        rows, starts, stops = (column[order].astype(np.int64) for column in self)
        row_offsets = rows * (stops.max(initial=0) + 1)
        running_max_stop = np.maximum.accumulate(row_offsets + stops)
        run_starts, run_lengths = arrays.find_runs(
            row_offsets + starts > np.append(-1, running_max_stop)[:-1]
        )
        return Spans(
            rows[run_starts],
            starts[run_starts],
            (running_max_stop - row_offsets)[run_starts + run_lengths - 1],
        )

    def lengths(self, n_rows: int) -> np.ndarray:
        """Return the total span length for each row."""
        return np.bincount(self.rows, self.stops - self.starts, n_rows).astype(np.int64)

    def to_arrow(self, n_rows: int) -> pa.ListArray:
        """Convert merged spans to an Arrow column of type ``SPANS_TYPE``."""
        pairs = pa.StructArray.from_arrays([self.starts, self.stops], ["start", "stop"])
        return arrays.list_array(pairs, self.rows, n_rows)

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Remove these merged byte spans from each text. Null text is treated as empty."""
        data, bounds = arrays.flatten_bytes(texts)
        span_bounds = (
            np.column_stack([self.starts, self.stops]) + bounds[self.rows, None]
        )
        segment_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return arrays.binary_array(
            data[keep_mask], bounds - arrays.sizes_to_offsets(self.lengths(len(texts)))
        )
