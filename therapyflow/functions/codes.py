"""Normalize and validate drug, procedure and diagnosis codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DRUG_CODE_LENGTH = 11


def pad_drug_code(code: Column | str) -> Column:
    """Left-pad a drug code with zeros. Longer values are truncated to the first 11 characters."""
    return F.lpad(code, DRUG_CODE_LENGTH, "0")


def strip_dots(code: Column | str) -> Column:
    """Remove dots from a diagnosis or procedure code to match claims: 'C50.1' becomes 'C501'."""
    return F.replace(code, F.lit("."))


def normalize_code(code_system: Column, code: Column | str) -> Column:
    """Normalize an 'NDC', 'HCPCS' or 'ICD10' code to its canonical format."""
    return F.when(code_system == "NDC", pad_drug_code(code)).otherwise(strip_dots(code))


def is_drug_code(code: Column | str) -> Column:
    """Check whether a string is a well-formed drug code. Leading zeros are optional."""
    return F.regexp_like(code, F.lit(rf"^[0-9]{{1,{DRUG_CODE_LENGTH}}}\z"))
