"""String expressions for parsing and normalizing identifiers, references and names."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_stem(file_name: Column) -> Column:
    """Return a file name without its last extension."""
    stem_length = (
        F.length(file_name) - F.length(F.substring_index(file_name, ".", -1)) - 1
    )
    return F.when(
        file_name.contains("."), F.substring(file_name, 1, stem_length)
    ).otherwise(file_name)


def decode_uri_path(uri: Column) -> Column:
    """Decode a file URI to Spark's path format. Unlike in form encoding, ``+`` is not a space."""
    return F.url_decode(
        F.regexp_replace(F.replace(uri, F.lit("+"), F.lit("%2B")), ":///", ":/")
    )


def clean_id(identifier: Column) -> Column:
    """Strip the ``.0`` that spreadsheets add to numeric ids like ``1001.0``. ``A.0`` is unchanged."""
    stripped_id = F.regexp_replace(identifier, r"\A([0-9]+)\.0\z", "$1")
    return F.when(identifier.endswith(".0"), stripped_id).otherwise(identifier)


def parse_numeric_id(identifier: Column, max_digits: int) -> Column:
    """Cast an id of up to ``max_digits`` digits to decimal. Any other id returns null."""
    is_numeric = identifier.rlike(rf"\A[0-9]{{1,{max_digits}}}\z")
    return F.when(is_numeric, identifier.try_cast(f"decimal({max_digits},0)"))


def referenced_store(reference: Column) -> Column:
    """Extract the store from the second word of a ledger reference, or null if there is none."""
    return F.get(F.split(reference, " ", 3), 1)


def leading_token(comments: Column) -> Column:
    """Return the untrimmed text before the first ``;``, or null if the first line has no ``;``."""
    token = F.substring_index(comments, ";", 1)
    return F.when(comments.contains(";") & ~token.contains("\n"), token)


def reference_matches(referenced_id: Column, order_id: Column) -> Column:
    """Return whether the id referenced in a comment equals the order id; false if either is null."""
    return F.coalesce(referenced_id == order_id, F.lit(False))


def build_match_key(store: Column, day: Column, seq: Column) -> Column:
    """Build a store-day-rank key such as ``101-2024-03-01-2``, or null if any part is null."""
    separator = F.lit("-")
    return F.concat(store, separator, day.cast("string"), separator, seq.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_form(name: Column) -> Column:
    """Normalize a name to a-z and 0-9 so matching ignores case, accents, spaces and punctuation."""
    unaccented = F.translate(name, *_build_accent_translation())
    return F.regexp_replace(ascii_lower(unaccented), "[^a-z0-9]+", "")


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return accented characters and their ASCII base letters as ``F.translate`` arguments."""
    base_by_char = {
        char: base
        for char in map(chr, range(0x80, 0x10000))
        if (base := unicodedata.normalize("NFD", char)[0]) in string.ascii_letters
    }
    return "".join(base_by_char), "".join(base_by_char.values())
