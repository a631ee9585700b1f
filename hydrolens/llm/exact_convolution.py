"""Exact convolutions of integers, many short rows at once.

The transform works modulo a prime.  It is computed as products of small
matrices in double precision, whose sums stay below 2**53 and so are exact.
"""

from __future__ import annotations

import functools

import numpy as np

PRIME = 7 * 2 ** 20 + 1
GENERATOR = 3


def reduced(values: np.ndarray) -> np.ndarray:
    """The values modulo ``PRIME``, around zero."""
    values -= PRIME * np.rint(values * (1 / PRIME))
    return values


def _powers(root: int, rows: int, columns: int) -> np.ndarray:
    """root ** (row * column) modulo ``PRIME``."""
    power = [1]
    for _ in range(rows * columns):
        power.append(power[-1] * root % PRIME)
    return reduced(np.array(power, float)[np.outer(np.arange(rows), np.arange(columns))])


class Transform:
    """Number-theoretic transforms of rows of ``size`` numbers; size is a power of 2 up to 4096.

    A transformed row is kept in an order of its own, which multiplication
    does not mind and the inverse undoes.
    """

    def __init__(self, size: int):
        self.size, self.low = size, 1 << (size.bit_length() // 2)
        self.high = size // self.low
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        back = pow(root, -1, PRIME)
        scale = pow(size, -1, PRIME)
        self.forward = [_powers(pow(r, self.low, PRIME), self.high, self.high) for r in (root, back)]
        self.across = [_powers(pow(r, self.high, PRIME), self.low, self.low) for r in (root, back)]
        turn, unturn = (_powers(r, self.high, self.low) for r in (root, back))
        self.turns = turn, reduced(unturn * scale)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        shaped = rows.reshape(-1, self.high, self.low)
        shaped = reduced(np.matmul(self.forward[0], shaped))
        return reduced(np.matmul(reduced(shaped * self.turns[0]), self.across[0]))

    def invert(self, rows: np.ndarray) -> np.ndarray:
        shaped = reduced(np.matmul(rows, self.across[1]))
        return reduced(np.matmul(self.forward[1], reduced(shaped * self.turns[1]))).reshape(-1, self.size)


@functools.lru_cache(maxsize=None)
def transform_of(size: int) -> Transform:
    return Transform(size)


def block_matches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where each block occurs in its window: rows of booleans, one for each shift below the block's length.

    Blocks have n numbers and windows 2 n.  A block occurs where the sum of its
    squared differences to the window is zero.  All numbers are integers from 0
    to ``largest_code(n)``, so the sum is below the prime and zero only if all
    differences are.
    """
    n = blocks.shape[1]
    transform = transform_of(2 * n)
    turned = np.zeros(windows.shape)
    turned[:, 0], turned[:, n + 1:] = blocks[:, 0], blocks[:, :0:-1]
    products = transform.invert(reduced(transform.apply(turned) * transform.apply(windows)))[:, :n]
    sums = np.zeros((len(windows), 2 * n + 1))
    np.cumsum(windows ** 2, axis=1, out=sums[:, 1:])
    squares = sums[:, n:2 * n] - sums[:, :n] + (blocks ** 2).sum(axis=1, keepdims=True)
    return reduced(squares - 2 * products) == 0


def largest_code(n: int) -> int:
    """The largest number for which n squared differences stay below the prime."""
    return int(((PRIME - 1) / n) ** 0.5)
