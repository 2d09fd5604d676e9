"""Executor-side parsing of CSV input splits ("pieces"): quote state tracking and field extraction.

Only a run of consecutive quotes can change the parser state. The run's length and adjacent bytes determine the
transition from either state. All runs in a batch are processed at once using cumulative sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltone.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Parser states: outside a quoted field, inside one, or after a parse error.
OUTSIDE, INSIDE, BROKEN = range(3)

QUOTE, COMMA, CR, LF = b'",\r\n'

SUMMARY_SCHEMA = "file string, start long, file_size long, n_lines long, n_bytes long, exits array<long>, n_begun array<long>"
RECORD_SCHEMA = "file string, record_no long, fields array<string>"
PART_SCHEMA = f"{RECORD_SCHEMA}, start long, line_no long, part binary"


def propagate_states(
    initial: int, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return the state before each transition and after the last. All states after the first error are ``BROKEN``.

    A transition keeps the state, flips it, or resets it to a fixed value. Each state is therefore the value of the
    last reset, flipped once for each flip since. A transition that is valid from only one state counts as a reset.
    """
    is_reset = np.append(
        True,
        (from_outside == from_inside)
        | (np.maximum(from_outside, from_inside) == BROKEN),
    )
    n_flips = np.cumsum(
        np.append(False, (from_outside == INSIDE) & (from_inside == OUTSIDE))
    )
    last_reset = np.maximum.accumulate(is_reset * np.arange(len(is_reset)))
    states = (
        np.append(initial, np.minimum(from_outside, from_inside))[last_reset]
        + n_flips
        - n_flips[last_reset]
    ) % 2
    next_states = np.append(
        initial, np.where(states[:-1] == OUTSIDE, from_outside, from_inside)
    )
    return np.where(np.logical_or.accumulate(next_states == BROKEN), BROKEN, states)


class QuoteStates:
    """Parser states across a byte buffer that ends in a line feed."""

    def __init__(self, data: np.ndarray, initial: int) -> None:
        self._quotes = np.flatnonzero(data == QUOTE)
        run_starts = np.flatnonzero(np.diff(self._quotes, prepend=-2) > 1)
        self._starts, self._lengths = self._quotes[run_starts], np.diff(
            run_starts, append=len(self._quotes)
        )
        prev_bytes = data[self._starts - 1]
        ends = self._starts + self._lengths
        is_odd = self._lengths % 2 == 1
        self._opens = (prev_bytes == COMMA) | (prev_bytes == LF)
        after_close = np.where(
            (data[ends] == COMMA) | (data[ends + (data[ends] == CR)] == LF),
            OUTSIDE,
            BROKEN,
        )
        from_outside = np.where(
            self._opens, np.where(is_odd, INSIDE, after_close), OUTSIDE
        )
        self._states = propagate_states(
            initial, from_outside, np.where(is_odd, after_close, INSIDE)
        )

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Return the parser state just before each position."""
        return self._states[np.searchsorted(self._starts, positions)]

    def markup(self) -> np.ndarray:
        """Return the positions of non-literal quotes: those enclosing a field, and one of each escaped pair."""
        was_outside = self._states[:-1] == OUTSIDE
        is_outside = self._states[1:] == OUTSIDE
        n_literal = np.where(
            was_outside & ~self._opens,
            self._lengths,
            (self._lengths - was_outside - is_outside) // 2,
        )
        return self._quotes[
            self._quotes >= np.repeat(self._starts + n_literal, self._lengths)
        ]


def split_records(data: np.ndarray) -> pa.ListArray:
    """Parse well-formed, newline-terminated records into fields. Empty fields are null and blank lines are skipped."""
    quoting = QuoteStates(data, OUTSIDE)
    delimiters = np.flatnonzero((data == COMMA) | (data == LF))
    delimiters = delimiters[quoting.before(delimiters) == OUTSIDE]
    last_fields = np.flatnonzero(data[delimiters] == LF)
    line_feeds = delimiters[last_fields]
    dropped = np.sort(
        np.concatenate(
            [delimiters, line_feeds[data[line_feeds - 1] == CR] - 1, quoting.markup()]
        )
    )
    offsets = np.append(0, delimiters - np.searchsorted(dropped, delimiters)).astype(
        np.int32
    )
    buffers = (
        np.packbits(np.diff(offsets) > 0, bitorder="little"),
        offsets,
        np.delete(data, dropped),
    )
    fields = pa.Array.from_buffers(
        pa.string(), len(delimiters), list(map(pa.py_buffer, buffers))
    )
    is_blank = _is_blank(data, np.append(0, line_feeds + 1)[:-1])
    return pa.ListArray.from_arrays(np.append(0, last_fields + 1), fields).filter(
        ~is_blank
    )


def follow_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summarize each split: its exit state and the number of records started, for every possible entry state."""
    for split, slices in _group_by_piece(batches, "file", "start", "file_size"):
        exit_states = [OUTSIDE, INSIDE, BROKEN]
        n_started = [0, 0, 0]
        n_lines = 0
        n_bytes = 0
        for lines in slices:
            data, offsets = _get_bytes_and_offsets(lines)
            n_lines = n_lines + len(lines)
            n_bytes = n_bytes + len(data)
            exit_states = exit_states if _is_utf8(lines) else [BROKEN] * 3
            for entry_state in (OUTSIDE, INSIDE):
                states = QuoteStates(data, exit_states[entry_state]).before(offsets)
                n_started[entry_state] += np.count_nonzero(
                    (states[:-1] == OUTSIDE) & ~_is_blank(data, offsets[:-1])
                )
                exit_states[entry_state] = states[-1]
        summary = {
            "n_lines": n_lines,
            "n_bytes": n_bytes,
            "exits": exit_states,
            "n_begun": n_started,
        }
        yield pa.RecordBatch.from_pylist([split | summary])


def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and parse the records of splits whose entry ``state`` is known.

    A record that spans splits or batches is emitted as one row per ``part`` instead. A row with null ``part`` and
    ``fields`` flags the one error that the lines alone cannot reveal: a file ending in a CR after a closing quote.
    """
    for split, slices in _group_by_piece(
        batches, "file", "start", "state", "n_before", "n_terminated"
    ):
        state = split["state"]
        n_started = split["n_before"]
        line_no = 0
        for lines in slices:
            (data, offsets), line_no = _get_bytes_and_offsets(lines), line_no + len(
                lines
            )
            if line_no > split["n_terminated"]:
                # The last line had no line feed, so a trailing CR is data. Insert another CR for the line ending.
                crlf_data = np.insert(data, -1, CR)
                if QuoteStates(crlf_data, state).before(len(crlf_data)) == BROKEN:
                    yield _build_record_batch(split, line_no, n_started)
                else:
                    data = crlf_data
                    offsets = np.append(offsets[:-1], len(crlf_data))
            states = QuoteStates(data, state).before(offsets)
            state = states[-1]
            record_boundaries = offsets[states == OUTSIDE]
            head_end, tail_start = (
                record_boundaries[[0, -1]]
                if len(record_boundaries)
                else offsets[[-1, -1]]
            )
            if head_end:
                yield _build_record_batch(
                    split, line_no, n_started - 1, part=data[:head_end]
                )
            if len(records := split_records(data[head_end:tail_start])):
                yield _build_record_batch(split, line_no, n_started, records)
            if tail_start < len(data):
                yield _build_record_batch(
                    split, line_no, n_started + len(records), part=data[tail_start:]
                )
            n_started += len(records) + (tail_start < len(data))


def parse_mended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse records that were reassembled from their parts."""
    for batch in batches:
        fields = split_records(_get_bytes_and_offsets(batch["part"])[0])
        yield pa.record_batch(
            {"file": batch["file"], "record_no": batch["record_no"], "fields": fields}
        )


def _build_record_batch(
    split: dict,
    line_no: int,
    record_no: int,
    fields: pa.ListArray | None = None,
    part: np.ndarray | None = None,
) -> pa.RecordBatch:
    fields = pa.nulls(1, pa.list_(pa.string())) if fields is None else fields
    content = pa.scalar(None if part is None else part.tobytes(), pa.binary())
    file, *part_columns = (
        pa.repeat(value, len(fields))
        for value in (split["file"], split["start"], line_no, content)
    )
    names = [column.split()[0] for column in PART_SCHEMA.split(", ")]
    return pa.record_batch(
        [file, record_no + np.arange(len(fields)), fields, *part_columns], names
    )


def _group_by_piece(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield each split's ``key_cols`` values and an iterator over its lines, one array per batch."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_boundary = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "start")
                )
            )
            boundaries = [
                0,
                *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
                len(batch),
            ]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )

    for split, group in groupby(
        iter_slices(),
        key=lambda rows: {name: rows[name][0].as_py() for name in key_cols},
    ):
        yield split, (rows["line"] for rows in group)


def _get_bytes_and_offsets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the lines' bytes, and each line's start offset followed by the final end offset."""
    lines = lines.cast(pa.binary())
    _, offsets_buffer, data_buffer = lines.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[lines.offset :][: len(lines) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _is_blank(data: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    return data[line_starts + (data[line_starts] == CR)] == LF


def _is_utf8(lines: pa.Array) -> bool:
    try:
        lines.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True
