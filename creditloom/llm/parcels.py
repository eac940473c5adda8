"""Compact encodings of keys and texts that reduce shuffle size.

Adjacent sorted 64-bit keys usually share their top 16 bits, and the bottom 16 bits of most n-gram
keys are zero. Storing these repetitive bits (``edges``) separately from the random bits between
them (``middles``) lets shuffle compression shrink them. The encoding is lossless.
"""

import numpy as np
import pyarrow as pa

from creditloom.llm.count_filter import get_shard_ids

SHARD_PAYLOAD_SCHEMA = "shard bigint, edges array<int>, middles array<int>"

# Serialized batches are stored and shuffled. Prose is 20% smaller at this level than the fastest.
_ZSTD_LEVEL = 6


def encode_shard_payloads(
    keys: np.ndarray, shard_count: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Encode sorted ``keys`` and their associated ``values`` as one row per shard."""
    shard_ids = get_shard_ids(keys, shard_count)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    rotated = (keys << 16) | (keys >> 48)
    key_columns = {
        "edges": rotated.astype(np.int32),
        "middles": (rotated >> 32).astype(np.int32),
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, x)
        for name, x in (key_columns | values).items()
    }
    return pa.record_batch({"shard": shard_ids[starts], **list_columns})


def decode_payload_keys(payloads: pa.RecordBatch) -> np.ndarray:
    """Decode the keys of all payload rows, preserving their order."""
    edge_bits, middle_bits = (
        payloads[name].flatten().to_numpy().view(np.uint32).astype(np.uint64)
        for name in ("edges", "middles")
    )
    rotated = (middle_bits << 32) | edge_bits
    return (rotated >> 16) | (rotated << 48)


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", _ZSTD_LEVEL))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(data: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_batch``."""
    return pa.ipc.open_stream(data).read_next_batch()
