"""Weighted sums of exponentials, the inner loop of a softmax.

Single sums run in ONNX Runtime, which takes about half of numpy's time for them. Every term is added, in 32-bit floats.
"""

from __future__ import annotations

import math
import os
from functools import cache

import numpy as np

from farebox.llm.mapped import zeros_on_disk

SOFTMAX_CELLS = 1 << 19
# Matrix products are fastest over multiples of so many columns.
LANES = 16
# Beside a square table of pairs lie strips, each so many times longer and narrower than the one before.
STRIPS, STRETCH = 3, 4
ONNX_INPUTS = ("targets", "columns", "weights")
# Each step names its result, its operator and its arguments.
ONNX_NODES = (
    ("products", "MatMul", "targets", "columns"),
    ("powers", "Exp", "products"),
    ("sums", "MatMul", "weights", "powers"),
)
FORMAT_VERSION, OPERATOR_SET, FLOAT = 8, 13, 1


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_field(number: int, value: int | str | bytes) -> bytes:
    """A field of a protocol buffer, by its number in onnx.proto."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    content = value.encode() if isinstance(value, str) else value
    return _encode_varint(number << 3 | 2) + _encode_varint(len(content)) + content


def _build_onnx_model() -> bytes:
    """The steps as an ONNX model over 32-bit floats of any shape."""
    floats = _encode_field(2, _encode_field(1, _encode_field(1, FLOAT)))
    nodes = [
        _encode_field(
            1,
            b"".join(_encode_field(1, name) for name in arguments)
            + _encode_field(2, result)
            + _encode_field(4, operator),
        )
        for result, operator, *arguments in ONNX_NODES
    ]
    inputs = [
        _encode_field(11, _encode_field(1, name) + floats) for name in ONNX_INPUTS
    ]
    output = _encode_field(12, _encode_field(1, "sums") + floats)
    graph = b"".join([*nodes, _encode_field(2, "weighted_sums"), *inputs, output])
    return (
        _encode_field(1, FORMAT_VERSION)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, OPERATOR_SET))
    )


@cache
def _session():
    # Unless this is set before it loads, the runtime sends usage reports to its maker.
    os.environ.setdefault("ORT_DISABLE_TELEMETRY", "1")
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # A task has one core, and a memory plan would be kept for every shape that comes by.
    options.intra_op_num_threads, options.enable_mem_pattern = 1, False
    return onnxruntime.InferenceSession(
        _build_onnx_model(), options, providers=["CPUExecutionProvider"]
    )


def log_sums(
    vectors: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each vector, the logarithm of the sum over all targets of ``weight * exp(vector @ target)``."""
    inputs = {"targets": targets, "weights": weights.astype(np.float32)[None]}
    sums = np.empty(len(vectors))
    rows = (SOFTMAX_CELLS // len(targets) // LANES + 1) * LANES
    for first in range(0, len(vectors), rows):
        inputs["columns"] = vectors[first : first + rows].T.copy()
        sums[first : first + rows] = _session().run(["sums"], inputs)[0][0]
    return np.log(sums)


def _compute_log_sum_table(
    rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """The ``log_sums`` of every vector of ``rows`` plus every one of ``columns``."""
    table = zeros_on_disk((len(rows), len(columns)), np.float32)
    step = SOFTMAX_CELLS // len(targets) + 1
    with np.errstate(all="ignore"):
        factors = np.exp(columns @ targets.T) * weights.astype(np.float32)
        for first in range(0, len(rows), step):
            products = rows[first : first + step] @ targets.T
            table[first : first + step] = np.log(
                np.exp(products, out=products) @ factors.T
            )
    return table


class PairLogSums:
    """The ``log_sums`` of a near vector plus a far one, for the likeliest pairs. Both lists go by falling frequency.

    The exponential of a sum is a product, so a whole table of pairs is one matrix product and needs no exponential per
    pair. A square of at most ``cells`` pairs the first vectors; the strips pair later ones with ever fewer of those.
    """

    def __init__(
        self,
        near: np.ndarray,
        far: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        cells: int,
    ):
        start = width = math.isqrt(cells)
        self._tables = [
            (0, 0, _compute_log_sum_table(near[:start], far[:width], targets, weights))
        ]
        for _ in range(STRIPS):
            end, width = start * STRETCH, width // STRETCH
            for side, (rows, columns) in enumerate([(near, far), (far, near)]):
                self._tables.append(
                    (
                        side,
                        start,
                        _compute_log_sum_table(
                            rows[start:end], columns[:width], targets, weights
                        ),
                    )
                )
            start = end

    @staticmethod
    def reach(cells: int) -> int:
        """How many vectors of each list the tables use."""
        return math.isqrt(cells) * STRETCH**STRIPS

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The value for each row of a near and a far place. It is not finite outside the tables or after overflow."""
        sums = np.full(len(pairs), np.nan)
        sides = pairs.T.copy()
        for side, start, table in self._tables:
            rows, columns = sides[side], sides[1 - side]
            inside = np.flatnonzero(
                (rows >= start)
                & (rows < start + len(table))
                & (columns < table.shape[1])
            )
            sums[inside] = table[rows[inside] - start, columns[inside]]
        return sums
