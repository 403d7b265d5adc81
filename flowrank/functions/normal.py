"""The standard normal density and log distribution function, vectorised with NumPy.

Spark has no error function, so the probit model evaluates Φ inside its
Arrow-batched task kernels.  ``log_cdf`` is accurate to about 1e-16 over the
whole line without underflow.  It rests on W. J. Cody's rational approximations
of the error function (Mathematics of Computation 23, 1969), a few operations a
value.
"""

from __future__ import annotations

import math

import numpy as np

LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)

# Cody's coefficients: erf(z) / z in z² up to 0.46875, exp(z²) erfc(z) in z up to 4, and the remainder of its expansion in 1 / z² beyond.
_NEAR = ((1.85777706184603153e-1, 3.16112374387056560e0, 1.13864154151050156e2, 3.77485237685302021e2, 3.20937758913846947e3),
         (1.0, 2.36012909523441209e1, 2.44024637934444173e2, 1.28261652607737228e3, 2.84423683343917062e3))
_MIDDLE = ((2.15311535474403846e-8, 5.64188496988670089e-1, 8.88314979438837594e0, 6.61191906371416295e1, 2.98635138197400131e2,
            8.81952221241769090e2, 1.71204761263407058e3, 2.05107837782607147e3, 1.23033935479799725e3),
           (1.0, 1.57449261107098347e1, 1.17693950891312499e2, 5.37181101862009858e2, 1.62138957456669019e3,
            3.29079923573345963e3, 4.36261909014324716e3, 3.43936767414372164e3, 1.23033935480374942e3))
_FAR = ((1.63153871373020978e-2, 3.05326634961232344e-1, 3.60344899949804439e-1, 1.25781726111229246e-1, 1.60837851487422766e-2, 6.58749161529837803e-4),
        (1.0, 2.56852019228982242e0, 1.87295284992346725e0, 5.27905102951428412e-1, 6.05183413124413191e-2, 2.33520497626869185e-3))


def log_pdf(x):
    x = np.asarray(x, dtype=np.float64)
    return -0.5 * x * x - LOG_SQRT_2PI


def _ratio(x, top, bottom):
    """Quotient of two polynomials, their coefficients from the highest power down."""
    over, under = np.full_like(x, top[0]), np.full_like(x, bottom[0])
    for a in top[1:]:
        over *= x
        over += a
    for b in bottom[1:]:
        under *= x
        under += b
    return over / under


def _scaled_erfc(z):
    """exp(z²) · erfc(z) for z ≥ 0."""
    out = np.empty_like(z)
    near, far = z <= 0.46875, z > 4.0
    middle = ~(near | far)
    x = z[near]
    out[near] = np.exp(x * x) * (1.0 - x * _ratio(x * x, *_NEAR))
    out[middle] = _ratio(z[middle], *_MIDDLE)
    x = z[far]
    w = 1.0 / (x * x)
    out[far] = (1.0 / math.sqrt(math.pi) - w * _ratio(w, *_FAR)) / x
    return out


def log_cdf(x):
    """log Φ(x), elementwise."""
    x = np.asarray(x, dtype=np.float64)
    tail = 0.5 * _scaled_erfc(np.abs(x) * math.sqrt(0.5))
    half_square = 0.5 * x * x
    out = np.log1p(-tail * np.exp(-half_square))
    low = x < 0
    out[low] = np.log(tail[low]) - half_square[low]
    return out
