"""Tokenization and normalization of text, tags and language codes in video metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on spaces, tabs, carriage returns and line feeds."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\r\n]+"), 0)


def word_set(*texts: Column) -> Column:
    """Return the sorted, distinct, lowercase tokens of the texts, preserving punctuation."""
    return F.sort_array(
        F.array_distinct(split_on_whitespace(F.lower(F.concat_ws(" ", *texts))))
    )


def extract_terms(*texts: Column) -> Column:
    """Extract lowercase alphanumeric tokens from strings or string arrays, excluding URLs."""
    cleaned_text = F.regexp_replace(
        F.lower(F.concat_ws(" ", *texts)), r"https?://\S+", " "
    )
    return F.regexp_extract_all(cleaned_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def tag_set(tags: Column) -> Column:
    """Trim, lowercase and deduplicate tags, dropping empty ones."""
    normalized_tags = F.transform(tags, lambda tag: F.lower(F.trim(tag)))
    return F.array_distinct(F.filter(normalized_tags, lambda tag: tag != ""))


def base_language(code: Column) -> Column:
    """Strip the region from a language code: ``pt-BR`` becomes ``pt``."""
    return F.substring_index(F.lower(code), "-", 1)
