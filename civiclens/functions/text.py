"""Text display rules: title case, sentence case and street labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters and runs of anything else; every non-letter ends a word.
_RUNS = r"(\p{L}+|\P{L}+)"
# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Street suffixes that the request map shows in upper case, in the order the
# plain-substring replacements are applied (" St" -> " ST", ...).
STREET_SUFFIXES = ["St", "Ave", "Blvd", "Rd", "Dr", "Ln", "Ct", "Pl", "Hwy"]


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(c: Column) -> Column:
    """Capitalise every maximal run of letters: first upper, rest lower.

    Any non-letter (digit, apostrophe, slash) ends a run, so ``3RD`` becomes
    ``3Rd`` and ``o'farrell`` becomes ``O'Farrell``.  NULL stays NULL.
    """
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)),
                                  F.lower(r.substr(F.lit(2), F.length(r)))))
        .otherwise(r))
    return F.array_join(fixed, "")


def sentence_case(c: Column) -> Column:
    """Underscores become spaces; first character upper, all others lower."""
    spaced = F.translate(c, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)),
                    F.lower(spaced.substr(F.lit(2), F.length(spaced))))


def street_label(c: Column, whole_words: bool = False) -> Column:
    """Short street address: the text before the first comma, stripped and
    title-cased, with street suffixes upper-cased.

    The map feed replaces plain substrings (``100 Steiner St`` becomes
    ``100 STeiner ST``); ``whole_words=True`` only touches whole words.
    """
    label = title_case(strip_space(F.substring_index(c, ",", 1)))
    for suffix in STREET_SUFFIXES:
        if whole_words:
            label = F.regexp_replace(label, rf"(?<= ){suffix}\b", suffix.upper())
        else:
            label = F.replace(label, F.lit(" " + suffix), F.lit(" " + suffix.upper()))
    return label


def compose_address(*parts: Column, missing: str = "Not Available",
                    unknown: str = "Address Unknown") -> Column:
    """Join the parts that are neither NULL nor ``missing`` with single spaces;
    ``unknown`` when none remains."""
    kept = F.array_compact(F.array(*[F.when(p != F.lit(missing), p) for p in parts]))
    return F.when(F.size(kept) == 0, F.lit(unknown)).otherwise(F.array_join(kept, " "))
