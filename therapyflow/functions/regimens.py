"""Regimens are sorted arrays of lowercase product names; the string form is only for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "-"


def product_set(*names: Column | str) -> Column:
    """Build a regimen as a sorted array of distinct, non-null, lowercase product names."""
    lowercase_names = F.array(*[F.lower(name) for name in names])
    return F.sort_array(F.array_distinct(F.array_compact(lowercase_names)))


def format_regimen(products: Column | str) -> Column:
    """Format a regimen as 'a-b-c'."""
    return F.array_join(products, SEPARATOR)


def split_regimen_name(regimen: Column | str) -> Column:
    """Split a regimen string into an array. Hyphenated product names are also split."""
    return F.split(regimen, SEPARATOR)


def therapy_line_label(line: Column) -> Column:
    """Return '1L' for the first line of therapy, '2L+' for later lines and null otherwise."""
    return F.when(line == 1, "1L").when(line > 1, "2L+")


def combination_type(drug_count: Column) -> Column:
    """Return 'Mono' for one drug, 'Doublet' for two and 'Triplet' for three or more."""
    return (
        F.when(drug_count == 1, "Mono")
        .when(drug_count == 2, "Doublet")
        .otherwise("Triplet")
    )
