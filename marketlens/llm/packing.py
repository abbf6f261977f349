"""Many small records as one binary value, so that a shuffle moves columns of numbers instead of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import text_blocks


def squeeze(data: bytes | np.ndarray) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def unsqueeze(data: bytes) -> np.ndarray:
    """The bytes that :func:`squeeze` was given."""
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd"), np.uint8) if size else np.zeros(0, np.uint8)


def _steps(column: np.ndarray) -> np.ndarray:
    """The step to each value from the one before, with the sign in the lowest bit."""
    size = column.dtype.itemsize
    step = np.diff(column.view(f"i{size}"), prepend=column.dtype.type(0).view(f"i{size}"))
    return ((step << 1) ^ (step >> (8 * size - 1))).view(f"u{size}")


def _from_steps(steps: np.ndarray, kind: type) -> np.ndarray:
    size = steps.dtype.itemsize
    step = (steps >> steps.dtype.type(1)).view(f"i{size}") ^ -(steps & steps.dtype.type(1)).view(f"i{size}")
    return np.cumsum(step, dtype=step.dtype).view(kind)


def pack(columns: Iterable[np.ndarray]) -> bytes:
    """Equally long columns as compressed bytes: the length, then each column byte plane by byte plane.

    A column whose values lie close to their neighbours is kept as steps.  High
    planes that hold only zeros are left out, so small numbers take few bytes.
    """
    parts = []
    for column in columns:
        column = np.ascontiguousarray(column)
        plain, steps = column.view(f"u{column.dtype.itemsize}"), _steps(column)
        stepped = bool(steps.sum(dtype=np.float64) < plain.sum(dtype=np.float64))
        planes = (steps if stepped else plain).view(np.uint8).reshape(-1, column.dtype.itemsize).T
        used = len(planes)
        while used and not planes[used - 1].any():
            used -= 1
        parts += [b"" if parts else len(column).to_bytes(4, "little"), bytes([used, stepped]), planes[:used].tobytes()]
    return squeeze(b"".join(parts))


def unpack(data: bytes, types: list[type]) -> list[np.ndarray]:
    """The columns that :func:`pack` was given."""
    raw, at, columns = unsqueeze(data), 4, []
    n = int.from_bytes(raw[:4].tobytes(), "little")
    for kind in types:
        used, stepped = int(raw[at]), raw[at + 1]
        column = np.zeros((n, np.dtype(kind).itemsize), np.uint8)
        column[:, :used] = raw[at + 2:at + 2 + used * n].reshape(used, n).T
        column = column.view(f"u{column.shape[1]}").reshape(-1)
        columns.append(_from_steps(column, kind) if stepped else column.view(kind))
        at += 2 + used * n
    return columns


#: Text that a task gathers before it packs it, so that each home's share is large enough to compress well.
HELD_TEXT = 32 << 20


def text_packer(homes: int):
    """Pack ids and texts for the home group of each id: ``(home, records, data)``."""
    def flush(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found: dict[int, list] = {}
        for ids, data, offsets in held:
            bounds = offsets.tolist()
            for k, home in enumerate(np.mod(ids, homes).tolist()):
                found.setdefault(home, []).append((ids[k], data[bounds[k]:bounds[k + 1]]))
        records = [pack([np.array([i for i, _ in rows], np.int64), np.array([len(t) for _, t in rows], np.int64)]) for rows in found.values()]
        texts = [squeeze(np.concatenate([t for _, t in rows])) for rows in found.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(records, pa.binary()), pa.array(texts, pa.binary())],
                                          names=["home", "records", "data"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch.column(1)):
                held.append((ids[first:end], data, offsets))
                size += len(data)
                if size >= HELD_TEXT:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    return work


def unpack_texts(records: bytes, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bytes and offsets of packed texts."""
    ids, lengths = unpack(records, [np.int64, np.int64])
    return ids, unsqueeze(text), np.concatenate([[0], np.cumsum(lengths)])


def joined(parts: list[list[np.ndarray]], types: list[type]) -> list[np.ndarray]:
    """The same columns of several packed values, end to end."""
    return [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, t) for k, t in enumerate(types)]


def prime_from(n: int) -> int:
    """The smallest prime not below ``n``: a number of groups that regular ids spread over evenly."""
    while any(n % k == 0 for k in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The other columns' values for each key in the first column, from rows sorted by it."""
    current, held = None, []
    for batch in batches:
        for key, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != current and held:
                yield current, held
                held = []
            current = key
            held.append(values)
    if held:
        yield current, held


def by_home(columns: list[np.ndarray], homes: int) -> Iterator[tuple[int, bytes]]:
    """Records whose first column is a document id, packed for the home group of each id."""
    home = np.mod(columns[0], homes)
    order = np.argsort(home, kind="stable")
    home = home[order]
    columns = [c[order] for c in columns]
    cuts = np.concatenate([[0], np.flatnonzero(home[1:] != home[:-1]) + 1, [len(home)]]) if len(home) else [0]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(home[a]), pack(c[a:b] for c in columns)
