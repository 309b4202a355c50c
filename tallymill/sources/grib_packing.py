"""Vectorized unpacking of GRIB2 field values."""

import struct

import numpy as np

# The supported data representation templates.
SIMPLE, COMPLEX, COMPLEX_DIFFERENCED, IEEE = PACKINGS = (0, 2, 3, 4)


def _decode_signed_int(octets: bytes) -> int:
    unsigned = int.from_bytes(octets)
    sign_bit = 1 << (8 * len(octets) - 1)
    return sign_bit - unsigned if unsigned >= sign_bit else unsigned


class _BitReader:
    """Reads sequences of bit-packed unsigned integers of up to 56 bits each. Every sequence is byte-aligned."""

    def __init__(self, data: bytes):
        self._size = len(data)
        self._words = np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=1)
        self._octet = 0

    def take(self, widths: np.ndarray) -> np.ndarray:
        """Read one integer for each bit width in ``widths``."""
        bit_offsets = 8 * self._octet + np.cumsum(widths) - widths
        self._octet += (int(widths.sum()) + 7) // 8
        if self._octet > self._size:
            raise ValueError("a GRIB2 data section is shorter than its header says")
        aligned = self._words[bit_offsets // 8] << (bit_offsets % 8).astype(np.uint64)
        return (aligned >> np.uint64(1) >> (63 - widths).astype(np.uint64)).astype(
            np.int64
        )


def _unpack_groups(packing: bytes, data: bytes, differenced: bool) -> np.ndarray:
    """Decode complex packing: per-group bases and bit widths, with optional first- or second-order differencing."""
    base_bits = packing[19]
    n_missing_codes = packing[22]
    (
        n_groups,
        min_width,
        width_bits,
        min_length,
        length_step,
        last_length,
        length_bits,
    ) = struct.unpack(">IBBIBIB", packing[31:47])
    order, n_octets = packing[47:49] if differenced else (0, 0)
    reader = _BitReader(data[(order + 1) * n_octets :])
    bases, widths, lengths = (
        reader.take(np.full(n_groups, n)) for n in (base_bits, width_bits, length_bits)
    )
    lengths = min_length + length_step * lengths
    lengths[-1:] = last_length
    bases = np.repeat(bases, lengths)
    widths = np.repeat(widths + min_width, lengths)
    offsets = reader.take(widths)

    # The highest one or two codes mark missing values. Zero-width groups store that marker in their base.
    present = np.where(
        widths > 0,
        offsets < (1 << widths) - n_missing_codes,
        bases < (1 << base_bits) - n_missing_codes,
    )
    values = (bases + offsets)[present]
    if order and len(values):
        *initial_values, min_diff = (
            _decode_signed_int(data[i * n_octets : (i + 1) * n_octets])
            for i in range(order + 1)
        )
        values += min_diff
        values[:order] = np.diff(initial_values, n=order, prepend=[0] * order)[
            : len(values)
        ]
        for _ in range(order):
            values = np.cumsum(values)
    return _scatter(values, present)


def _scatter(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    scattered = np.full(len(present), np.nan)
    scattered[present] = values
    return scattered


def unpack_values(
    packing: bytes, bitmap: bytes | None, data: bytes, n_points: int
) -> np.ndarray:
    """Decode one value per grid point (NaN if missing) from section 5 and the payloads of sections 6 and 7."""
    n_values, template = struct.unpack(">IH", packing[5:11])
    if template == IEEE:
        values = np.frombuffer(data, f">f{4 * packing[11]}", n_values).astype(
            np.float64
        )
    else:
        is_constant = template != SIMPLE and not any(packing[31:35])
        if template == SIMPLE or is_constant:
            scaled = _BitReader(data).take(
                np.full(n_values, 0 if is_constant else packing[19])
            )
        else:
            scaled = _unpack_groups(packing, data, template == COMPLEX_DIFFERENCED)
        (reference,) = struct.unpack(">f", packing[11:15])
        values = (
            reference + scaled * 2.0 ** _decode_signed_int(packing[15:17])
        ) / 10.0 ** _decode_signed_int(packing[17:19])
    if bitmap is not None:
        values = _scatter(
            values,
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n_points).astype(bool),
        )
    if len(values) != n_points:
        raise ValueError(
            f"a GRIB2 field holds {len(values)} values for {n_points} nodes"
        )
    return values
