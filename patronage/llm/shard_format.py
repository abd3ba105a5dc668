"""On-disk format for a shard of token ids: a raw payload file and an index with constant-time key lookup.

``<name>.bin`` contains only the concatenated token ids of its documents, so a trainer can memory-map it.
``<name>.idx`` contains the following sections, all little-endian:

====== ==================================================================================================
header magic bytes, token id width in bytes, record count and distinct key count
slots  one per key, positioned by the perfect hash: fingerprint, first record index and record count
record one per document, in order: key, start offset in the payload and token count
pilots one per bucket of the minimal perfect hash
====== ==================================================================================================

Records with a null key come last and are not referenced by any slot. The fingerprint is a bijective hash of the 64-bit
key, so lookups never return false positives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs

from patronage.llm import perfect_hash
from patronage.llm.arrays import mix64, lengths_to_offsets

MAGIC = b"TOKIDX01"
HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("id_bytes", "<i8"), ("n_records", "<i8"), ("n_keys", "<i8")]
)
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("first_record", "<i4"), ("n_records", "<i4")]
)
RECORD_DTYPE = np.dtype([("key", "<i8"), ("start", "<i8"), ("n_tokens", "<i8")])
PILOT_DTYPE = np.dtype("<i4")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _build_slot_table(keys: np.ndarray, pilots: np.ndarray) -> np.ndarray:
    """Build one slot per distinct record key, stored at the index given by the perfect hash."""
    unique_keys, first_records, counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    fingerprints = mix64(unique_keys)
    slots = np.zeros(len(unique_keys), SLOT_DTYPE)
    slot_indices = perfect_hash.slot_indices(
        fingerprints,
        pilots[perfect_hash.bucket_indices(fingerprints, len(slots))],
        len(slots),
    )
    slots[slot_indices] = np.rec.fromarrays(
        [fingerprints, first_records, counts], SLOT_DTYPE
    )
    return slots


def write_shard(
    path: str, keys: pa.Array, token_ids: pa.ListArray, id_bytes: int
) -> None:
    """Write a shard's payload and index files. Documents must be sorted by key, with nulls last."""
    records = np.zeros(len(keys), RECORD_DTYPE)
    records["key"], records["n_tokens"] = keys.fill_null(0), token_ids.value_lengths()
    records["start"] = lengths_to_offsets(records["n_tokens"])[:-1]
    non_null_keys = keys.drop_null().to_numpy()
    pilots = perfect_hash.find_pilots(mix64(np.unique(non_null_keys)))
    slots = _build_slot_table(non_null_keys, pilots)

    filesystem, base_path = _resolve_filesystem(path)
    with filesystem.open_output_stream(f"{base_path}.bin") as payload:
        payload.write(token_ids.flatten().to_numpy().astype(f"<u{id_bytes}").tobytes())
    with filesystem.open_output_stream(f"{base_path}.idx") as index:
        for section in (
            np.array((MAGIC, id_bytes, len(records), len(slots)), HEADER_DTYPE),
            slots,
            records,
            pilots,
        ):
            index.write(section.tobytes())


def _read_array(
    file: pa.NativeFile,
    section_offset: int,
    dtype: np.dtype,
    start_index: int,
    count: int,
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize,
            section_offset + int(start_index) * dtype.itemsize,
        ),
        dtype,
    )


class ShardReader:
    """Random-access reader for an open shard. Only the header is read eagerly."""

    def __init__(self, payload: pa.NativeFile, index: pa.NativeFile):
        magic, id_bytes, self._n_records, self._n_keys = _read_array(
            index, 0, HEADER_DTYPE, 0, 1
        ).item()
        if magic != MAGIC:
            raise ValueError("Not an index of token ids")
        self._payload = payload
        self._index = index
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._records_at = HEADER_DTYPE.itemsize + self._n_keys * SLOT_DTYPE.itemsize
        self._pilots_at = self._records_at + self._n_records * RECORD_DTYPE.itemsize

    def find(self, key: int) -> np.ndarray:
        """Return a key's records, or an empty array if it is absent. Uses three small reads: pilot, slot, records."""
        if not self._n_keys:
            return np.empty(0, RECORD_DTYPE)
        fingerprint = mix64(np.array([key], np.int64))
        pilot = _read_array(
            self._index,
            self._pilots_at,
            PILOT_DTYPE,
            perfect_hash.bucket_indices(fingerprint, self._n_keys)[0],
            1,
        )
        slot_index = perfect_hash.slot_indices(fingerprint, pilot, self._n_keys)[0]
        stored_fingerprint, first_record, n_records = _read_array(
            self._index, HEADER_DTYPE.itemsize, SLOT_DTYPE, slot_index, 1
        ).item()
        return _read_array(
            self._index,
            self._records_at,
            RECORD_DTYPE,
            first_record,
            n_records if stored_fingerprint == fingerprint[0] else 0,
        )

    def token_ids(self, record: np.void) -> np.ndarray:
        return _read_array(
            self._payload, 0, self._id_type, record["start"], record["n_tokens"]
        )

    def scan(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Return all records, the number of records with a non-null key, and all token ids.

        Raise ``ValueError`` if the perfect hash does not map every key to its records.
        """
        records = _read_array(
            self._index, self._records_at, RECORD_DTYPE, 0, self._n_records
        )
        slots = _read_array(
            self._index, HEADER_DTYPE.itemsize, SLOT_DTYPE, 0, self._n_keys
        )
        pilots = _read_array(
            self._index,
            self._pilots_at,
            PILOT_DTYPE,
            0,
            perfect_hash.bucket_count(self._n_keys),
        )
        n_keyed = int(slots["n_records"].sum())
        if not np.array_equal(
            slots, _build_slot_table(records["key"][:n_keyed], pilots)
        ):
            raise ValueError(
                "The index is damaged: its hash does not lead to its records"
            )
        return (
            records,
            n_keyed,
            _read_array(self._payload, 0, self._id_type, 0, records["n_tokens"].sum()),
        )


@contextmanager
def open_shard(path: str) -> Iterator[ShardReader]:
    filesystem, base_path = _resolve_filesystem(path)
    with filesystem.open_input_file(
        f"{base_path}.bin"
    ) as payload, filesystem.open_input_file(f"{base_path}.idx") as index:
        yield ShardReader(payload, index)
