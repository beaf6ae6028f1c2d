"""CRC-32C checksum, which the standard library does not provide.

A CRC is the XOR of each byte's position-dependent contribution. Vectorized NumPy lookups over fixed-size blocks are
many times faster than a Python loop over the bytes.
"""

import numpy as np

_CASTAGNOLI_POLYNOMIAL = 0x82F63B78
_ALL_ONES = 0xFFFFFFFF
_BLOCK_BYTES = 256


def _build_zero_shift_table(registers: np.ndarray) -> np.ndarray:
    """Build a table where row ``n`` holds the register values after ``n`` zero bytes, up to ``_BLOCK_BYTES``."""
    rows = [registers]
    for _ in range(8 * _BLOCK_BYTES):
        rows.append((rows[-1] >> 1) ^ (rows[-1] & 1) * _CASTAGNOLI_POLYNOMIAL)
    return np.array(rows[::8], np.uint32)


_LOOKUP_TABLE = _build_zero_shift_table(np.arange(256))[:0:-1].copy()
_ROW_OFFSETS = np.arange(_BLOCK_BYTES) * 256
_INITIAL_REGISTERS = _build_zero_shift_table(np.array(_ALL_ONES)).tolist()
# Carrying the register into a block is equivalent to XORing it with the block's first four bytes.
_CARRY_TABLES = _LOOKUP_TABLE[:4].tolist()


def crc32c(data: bytes) -> int:
    """Return the CRC-32C checksum of ``data``."""
    values = np.frombuffer(data, np.uint8)
    prefix_len = len(data) % _BLOCK_BYTES
    crc = _INITIAL_REGISTERS[prefix_len] ^ int(
        np.bitwise_xor.reduce(
            _LOOKUP_TABLE.take(
                _ROW_OFFSETS[_BLOCK_BYTES - prefix_len :] + values[:prefix_len]
            )
        )
    )
    if len(data) > prefix_len:
        table0, table1, table2, table3 = _CARRY_TABLES
        contributions = _LOOKUP_TABLE.take(
            _ROW_OFFSETS + values[prefix_len:].reshape(-1, _BLOCK_BYTES)
        )
        for block_crc in np.bitwise_xor.reduce(contributions, axis=1).tolist():
            crc = (
                block_crc
                ^ table0[crc & 0xFF]
                ^ table1[crc >> 8 & 0xFF]
                ^ table2[crc >> 16 & 0xFF]
                ^ table3[crc >> 24]
            )
    return crc ^ _ALL_ONES
