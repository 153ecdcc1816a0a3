"""Site and constellation labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightsky.config import DEFAULTS, Settings

# Leading or trailing runs of Unicode space separators (no-break spaces
# included, tabs excluded), the characters a site label is trimmed of.
EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def normalize_label(col: Column) -> Column:
    """Underscores become spaces, edge spaces go, the rest is lower-cased.

    Inner runs of spaces and accents are kept, so ``reserva  mbaracayu`` and
    ``Mbaracayú`` stay distinguishable from the canonical spelling.
    """
    return F.lower(F.regexp_replace(F.translate(col, "_", " "), EDGE_SPACES, ""))


def canonical_location(col: Column, settings: Settings = DEFAULTS) -> Column:
    """Canonical site name of a raw spelling: the first matching rule, else the label."""
    label = normalize_label(col)
    mapped = None
    for rule in settings.site_rules:
        test = label.contains(rule.needle)
        mapped = F.when(test, F.lit(rule.name)) if mapped is None else mapped.when(test, F.lit(rule.name))
    return label if mapped is None else mapped.otherwise(label)


def canonical_from_label(label: Column, settings: Settings = DEFAULTS) -> Column:
    """Same rule as :func:`canonical_location`, applied to an already cleaned label."""
    mapped = None
    for rule in settings.site_rules:
        test = label.contains(rule.needle)
        mapped = F.when(test, F.lit(rule.name)) if mapped is None else mapped.when(test, F.lit(rule.name))
    return label if mapped is None else mapped.otherwise(label)


def upper_label(col: Column) -> Column:
    """Upper-cased constellation name."""
    return F.upper(col)
