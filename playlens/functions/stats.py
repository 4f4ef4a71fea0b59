"""Column arithmetic for contingency-table statistics and kernel density."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_cell(observed: Column, expected: Column, yates: Column) -> Column:
    """One cell's share of Pearson's chi-square; with ``yates`` the |O - E| is reduced by 0.5 (not below 0)."""
    diff = F.abs(observed - expected)
    diff = F.when(yates, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff)
    return diff * diff / expected


def bias_corrected_cramers_v(chi2: Column, n: Column, r: Column, k: Column) -> Column:
    """Cramér's V with the bias correction of Bergsma (2013); null when undefined.

    phi2 = max(0, chi2/n - (r-1)(k-1)/(n-1)); r' = r - (r-1)^2/(n-1), k' likewise;
    V = sqrt(phi2 / min(r'-1, k'-1)), null when that minimum is not positive or n <= 1.
    """
    nm1 = n - F.lit(1)
    phi2 = F.greatest(F.lit(0.0), chi2 / n - (r - 1) * (k - 1) / nm1)
    r_corr = r - (r - 1) * (r - 1) / nm1
    k_corr = k - (k - 1) * (k - 1) / nm1
    denom = F.least(r_corr - 1, k_corr - 1)
    return F.when((n > 1) & (denom > 0), F.sqrt(phi2 / denom))


def normal_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-(z * z) / 2.0) / F.lit(math.sqrt(2.0 * math.pi))
