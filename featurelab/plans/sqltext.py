"""Pieces of reference SQL (DuckDB dialect) shared by the queries' own tests."""

from __future__ import annotations


def rnd(expr: str, decimals: int) -> str:
    """Round half away from zero in doubles, infinities passed through."""
    scale = f"1e{decimals}"
    return (f"(CASE WHEN isinf(({expr})::DOUBLE) THEN ({expr})::DOUBLE "
            f"ELSE sign(({expr})::DOUBLE) * floor(abs(({expr})::DOUBLE) * {scale} + 0.5) / {scale} + 0.0 END)")


LABEL_NAME = "(CASE WHEN label = 1 THEN 'Phishing' ELSE 'Benign' END)"
