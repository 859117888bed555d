"""File format that stores token ids as compressed planes with an index for random access.

Ids are split into fixed-size blocks. Each block is transposed so that a plane holds the same byte,
or bit, of all its ids: high-order planes have far lower entropy than low-order ones and compress
better separately. All numbers are little-endian. A file contains these sections, in order:

========== ===================================================================================
frames     a checksummed zstandard frame per plane of each block, least significant plane first
index      uint64 start offset of every frame, followed by the end offset of the last frame
documents  int64 document ids; uint8 null mask (1 = null id); uint64 cumulative token counts
trailer    see ``_TRAILER_FORMAT``
========== ===================================================================================
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from hourcast.llm.batches import lengths_to_offsets

_MAGIC = b"IDPLANE1"

# Bytes per id, bits per plane, ids per block, id count, document count, index offset, magic bytes.
_TRAILER_FORMAT = "<BBIQQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


@dataclass(frozen=True)
class PlaneLayout:
    """Block and plane dimensions. ``plane_bits`` is 8 for byte planes or 1 for bit planes."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    def __post_init__(self):
        if (
            not 1 <= self.id_bytes <= 4
            or self.plane_bits not in (1, 8)
            or self.block_ids < 1
        ):
            raise ValueError(
                f"{self} needs 1 to 4 bytes, planes of 1 or 8 bits and a block size."
            )

    @property
    def planes(self) -> int:
        """The number of planes per block."""
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block of ids into one row of bytes per plane."""
        by_byte = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        if by_byte[self.id_bytes :].any():
            raise ValueError(f"An id doesn't fit in {self.id_bytes} bytes.")
        planes = np.ascontiguousarray(by_byte[: self.id_bytes])
        if self.plane_bits == 1:
            by_bit = np.unpackbits(planes, axis=0, bitorder="little")
            planes = np.packbits(by_bit, axis=1, bitorder="little")
        return planes

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct the ``count`` ids of a block from its planes."""
        if self.plane_bits == 1:
            planes = np.unpackbits(planes, axis=1, count=count, bitorder="little")
        ids = np.zeros(count, "<u4")
        for plane_index, plane in enumerate(planes):
            ids |= plane.astype("<u4") << plane_index * self.plane_bits
        return ids


class PlaneWriter:
    """Append documents to a stream, buffering less than one block of ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self.n_ids = 0
        self._stream, self._layout = stream, layout
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._waiting = np.empty(0, np.int32)
        self._index = [0]
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self._doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self._lengths.append(lengths)
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush any partial block, then write the index, document metadata and trailer."""
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        self._stream.write(np.array(self._index, "<u8").tobytes())
        self._stream.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        self._stream.write(
            np.cumsum(np.concatenate(self._lengths)).astype("<u8").tobytes()
        )
        sizes = self.n_ids, len(doc_ids), self._index[-1]
        self._stream.write(
            struct.pack(_TRAILER_FORMAT, *astuple(self._layout), *sizes, _MAGIC)
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            frame = self._compress(plane.tobytes())
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """Random-access reader. Document ``doc_ids[i]`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(_TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete file of token planes.")
        *layout, self.n_ids, n_docs, index_offset, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._decompress = zstandard.ZstdDecompressor().decompress

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(file.read(count * np.dtype(dtype).itemsize), dtype)

        file.seek(index_offset)
        n_blocks = -(-self.n_ids // self._layout.block_ids)
        self._index = read_array("<i8", n_blocks * self._layout.planes + 1)
        self.doc_ids = pa.array(read_array("<i8", n_docs), mask=read_array("?", n_docs))
        self.offsets = lengths_to_offsets(np.diff(read_array("<i8", n_docs), prepend=0))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only overlapping blocks."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"The file has ids 0 to {self.n_ids}, not {start} to {stop}."
            )
        block_size = self._layout.block_ids
        blocks = map(self._block, range(start // block_size, -(-stop // block_size)))
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        layout = self._layout
        offsets = self._index[block_index * layout.planes :][: layout.planes + 1]
        frames = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            self._decompress(frames[a:b]) for a, b in pairwise(offsets - offsets[0])
        ]
        count = min(layout.block_ids, self.n_ids - block_index * layout.block_ids)
        rows = np.frombuffer(b"".join(planes), np.uint8).reshape(layout.planes, -1)
        return layout.from_planes(rows, count)
