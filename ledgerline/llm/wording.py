"""Words of a text, and fingerprints of runs of consecutive words."""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)
_PRIME = (1 << 31) - 1
# Bytes of a text handled at a time, so that a long text needs no more than its running sums.
_BLOCK = 1 << 16


def _powers(base: int, n: int, modulus: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1 on."""
    return np.fromiter(accumulate(repeat(base, n - 1), lambda x, y: x * y % modulus, initial=1), np.uint64, n)


class _Polynomial:
    """Values of runs of bytes, taken as coefficients of a polynomial modulo ``modulus``."""

    def __init__(self, rng: np.random.Generator, modulus: int, base: int):
        self.modulus, self.base, self.inverse = modulus, base, pow(base, -1, modulus)
        self.codes = rng.integers(0, 1 << 30, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers, self.back = (_powers(x, _BLOCK, modulus) for x in (base, self.inverse))

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        return values if self.modulus == 1 << 64 else values % np.uint64(self.modulus)

    def _folded(self, values: np.ndarray) -> np.ndarray:
        """As ``_reduced`` but faster, as 2**31 is 1 modulo the prime; the result may exceed the prime a little."""
        return values if self.modulus == 1 << 64 else (values & np.uint64(_PRIME)) + (values >> _SHIFT)

    def sums(self, raw: np.ndarray) -> np.ndarray:
        """Running sums of the terms, with a leading 0."""
        out = np.zeros(len(raw) + 1, np.uint64 if self.modulus == 1 << 64 else np.uint32)
        for at in range(0, len(raw), _BLOCK):
            part = raw[at:at + _BLOCK]
            terms = self._folded(self.codes[part] * self.powers[:len(part)])
            if at:
                terms = self._folded(terms * np.uint64(pow(self.base, at, self.modulus)))
            terms[:1] += out[at]
            out[at + 1:at + 1 + len(part)] = self._folded(np.cumsum(terms))
        return out

    def runs(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The value of each run, moved to the start of the text."""
        value = self._reduced(sums[ends].astype(np.uint64) + np.uint64(2 * self.modulus % (1 << 64)) - sums[starts])
        value = self._reduced(value * self.back[starts % _BLOCK])
        if len(sums) <= _BLOCK:
            return value
        steps = _powers(pow(self.inverse, _BLOCK, self.modulus), len(sums) // _BLOCK + 1, self.modulus)
        return self._reduced(value * steps[starts // _BLOCK])


class Fingerprints:
    """64-bit fingerprints of any runs of words of a text, from one pass over its bytes.

    A run's bytes are the coefficients of two polynomials, one modulo 2**64 and
    one modulo a prime.  With the running sums of its terms, the value of any
    run is one subtraction, and a multiplication moves the run to the start.
    Modulo 2**64 alone, some patterns of 1,024 letters agree whatever the base is.
    """

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self._wide = _Polynomial(rng, 1 << 64, int(rng.integers(0, 1 << 60)) * 8 + 5)
        self._prime = _Polynomial(rng, _PRIME, int(rng.integers(1 << 20, _PRIME)))

    def sums(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of a text's terms in both polynomials."""
        raw = np.frombuffer(text, np.uint8)
        return self._wide.sums(raw), self._prime.sums(raw)

    def runs(self, sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the bytes from each start to each end."""
        value = self._wide.runs(sums[0], starts, ends) ^ self._prime.runs(sums[1], starts, ends) * _MIX
        value = (value ^ (value >> _SHIFT)) * _MIX
        return value ^ (value >> _SHIFT)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text whose words are joined by single spaces."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    return np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(text)]])


def shingles(text: bytes, size: int, fingerprints: Fingerprints) -> np.ndarray:
    """Distinct fingerprints, sorted, of all runs of ``size`` words; of the whole text if it has fewer words.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    text = b" ".join(text.lower().split())
    starts, ends = word_bounds(text)
    size = min(size, len(starts))
    if not size:
        return np.zeros(0, np.uint64)
    return np.unique(fingerprints.runs(fingerprints.sums(text), starts[:len(starts) - size + 1], ends[size - 1:]))
