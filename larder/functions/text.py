"""String and array column expressions for recipe text.

Everything here is a built-in Spark expression (regular expressions, higher-order
array functions), so it runs inside the JVM with no Python round trip.

Regular expressions use Java syntax. Two character classes stand in for Python's
notions used by the catalog's rules:

* ``WS`` is white space as Python's ``str.isspace`` sees it: Java's ``\\s`` plus
  every Unicode separator and the ASCII separators ``\\x1c``-``\\x1f`` and ``\\x85``.
* ``WORD`` is a word character as Python's ``re`` sees it: Unicode letters,
  numbers and ``_`` (Java's ``\\w`` alone misses ``é`` and ``½``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
WORD = r"[\p{L}\p{N}_]"

# Preparation words dropped from parsed ingredient lists.
PREPARATION_TERMS = [
    "divided", "chopped", "finely chopped", "thinly sliced", "minced",
    "coarsely chopped", "peeled", "room temperature", "freshly ground", "halved",
    "trimmed", "melted", "sliced", "cored", "grated", "diced", "crushed",
    "smashed", "ground", "plus more",
]

# Units removed, with their leading quantity, from the start of an ingredient.
QUANTITY_UNITS = [
    "teaspoon", "tablespoon", "cup", "ounce", "oz", "lb", "pound", "clove",
    "cloves", "large", "small", "medium",
]

# Leading quantity and unit: ASCII digits, an optional fraction, then a unit
# with no word boundary after it (so "2 cups flour" leaves "s flour").
QUANTITY_PREFIX = (
    r"^[0-9]+(/[0-9]+)?" + WS + "*(" + "|".join(QUANTITY_UNITS) + ")" + WS + "*"
)

IMAGE_EXTENSIONS = [".jpg", ".jpeg", ".png"]

SECTION_MARKERS = ["TITLE:", "INGREDIENTS:", "INSTRUCTIONS:"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.regexp_replace(col_of(c), f"^{WS}+|{WS}+$", "")


def is_blank(c) -> Column:
    """True for text that is empty or only white space."""
    return strip_ws(c) == F.lit("")


def parse_ingredients(ingredients) -> Column:
    """Base ingredient names from ingredient text, in order, repeats kept.

    Deletes quote characters, splits on commas, trims and lower-cases each
    piece, drops empty pieces and preparation terms, removes one leading
    quantity-and-unit prefix and drops what is then empty or a preparation
    term. List brackets are not removed. Null text gives an empty list.
    """
    text = F.translate(F.coalesce(col_of(ingredients), F.lit("")), "'\"", "")
    pieces = F.transform(F.split(text, ",", -1), lambda p: F.lower(strip_ws(p)))
    kept = F.filter(pieces, lambda p: (p != F.lit("")) & ~p.isin(PREPARATION_TERMS))
    bare = F.transform(kept, lambda p: strip_ws(F.regexp_replace(p, QUANTITY_PREFIX, "")))
    return F.filter(bare, lambda p: (p != F.lit("")) & ~p.isin(PREPARATION_TERMS))


def clean_ingredients(ingredients) -> Column:
    """Keep only letters, numbers, ``_``, white space, ``,``, ``.`` and ``-``."""
    return F.regexp_replace(
        col_of(ingredients), r"[^\p{L}\p{N}_\s\p{Z}\x{1C}-\x{1F}\x{85},.\-]", "")


def collapse_whitespace(text) -> Column:
    """Replace every run of white space by one space; ends are not trimmed."""
    return F.regexp_replace(col_of(text), f"{WS}+", " ")


def compose_text(title, ingredients, instructions, separator: str = "\n") -> Column:
    """The marked training text; a null part inserts empty text."""
    def part(c):
        return F.coalesce(col_of(c), F.lit(""))
    return F.concat(
        F.lit("TITLE: "), part(title),
        F.lit(separator + "INGREDIENTS: "), part(ingredients),
        F.lit(separator + "INSTRUCTIONS: "), part(instructions))


def file_name(path) -> Column:
    """Last ``/`` part of a path; empty text for a null path."""
    return F.regexp_extract(F.coalesce(col_of(path), F.lit("")), r"([^/]*)$", 1)


def drop_image_extension(name) -> Column:
    """Remove one final .jpg, .jpeg or .png, ignoring case."""
    return F.regexp_replace(col_of(name), r"(?i)\.(jpg|jpeg|png)$", "")


def image_key(name) -> Column:
    """Join key for image and file names.

    Removes an image extension, trims, lower-cases, deletes everything but
    letters, numbers, ``_``, white space and ``-``, and turns spaces into ``_``.
    """
    key = F.lower(strip_ws(drop_image_extension(name)))
    key = F.regexp_replace(key, r"[^\p{L}\p{N}_\s\p{Z}\x{1C}-\x{1F}\x{85}\-]", "")
    return F.regexp_replace(key, " ", "_")


def path_stem(name) -> Column:
    """File name without its final extension (leading dots are not one)."""
    return F.regexp_replace(col_of(name), r"^(\.*[^.][\s\S]*)\.[^.]*$", "$1")


def title_case(text) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter."""
    runs = F.regexp_extract_all(col_of(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r))
    return F.array_join(cased, "")


def title_from_path(path) -> Column:
    """Dish title from a photo path: stem, ``_`` as spaces, title case."""
    return title_case(F.regexp_replace(path_stem(file_name(path)), "_", " "))


def enforce_title(text, image_path, error) -> Column:
    """Prefix a title line made from the file name when the text has none.

    Failed generations (non-null error) keep their text unchanged.
    """
    body = F.coalesce(col_of(text), F.lit(""))
    titled = F.when(strip_ws(body).startswith("TITLE:"), body).otherwise(
        F.concat(F.lit("TITLE: "), title_from_path(image_path), F.lit("\n"), body))
    return F.when(col_of(error).isNotNull(), col_of(text)).otherwise(titled)


def lacks_marker(text) -> Column:
    """True when text (null as empty) misses any of the three section markers."""
    body = F.coalesce(col_of(text), F.lit(""))
    present = None
    for marker in SECTION_MARKERS:
        cond = body.contains(marker)
        present = cond if present is None else (present & cond)
    return ~present


# Python list literal of strings, checked before decoding; nothing is executed.
_SQ = r"'(?:[^'\\\r\n]++|\\[\s\S])*+'"
_DQ = r'"(?:[^"\\\r\n]++|\\[\s\S])*+"'
_LIT = f"(?:{_SQ}|{_DQ})"
_SP = r"[ \t\f\r\n]*"
LIST_LITERAL = rf"^\[{_SP}(?:{_LIT}(?:{_SP},{_SP}{_LIT})*+{_SP},?{_SP})?\]$"
_EVEN_BACKSLASHES = r"(?<!\\)((?:\\\\)*)"
# Octal, long Unicode and named escapes; a list that has one stays text.
_UNSUPPORTED = r"\\(?:[1-7]|0[0-7]|[NU])"


def decode_list_literal(ingredients) -> Column:
    """Decode a Python list literal of strings into ``struct(items, decoded)``.

    Python escapes are rewritten to their JSON spelling and the list is parsed
    with ``from_json``; text that is not such a literal gives
    ``items = null, decoded = false``.
    """
    raw = strip_ws(col_of(ingredients))
    valid = F.coalesce(raw.rlike(LIST_LITERAL) & ~raw.rlike(_EVEN_BACKSLASHES + _UNSUPPORTED), F.lit(False))
    js = F.regexp_replace(raw, rf",{_SP}\]$", "]")
    js = F.regexp_replace(js, _EVEN_BACKSLASHES + r"\\\n", "$1")
    js = F.regexp_replace(js, _EVEN_BACKSLASHES + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    js = F.regexp_replace(js, _EVEN_BACKSLASHES + r"\\a", r"$1\\u0007")
    js = F.regexp_replace(js, _EVEN_BACKSLASHES + r"\\v", r"$1\\u000b")
    js = F.regexp_replace(js, _EVEN_BACKSLASHES + r"\\0(?![0-7])", r"$1\\u0000")
    js = F.regexp_replace(js, _EVEN_BACKSLASHES + r"\\([^\\'\"abfnrtv0-7xNuU])", r"$1\\\\$2")
    parsed = F.from_json(js, "array<string>", {
        "allowSingleQuotes": "true",
        "allowBackslashEscapingAnyCharacter": "true",
        "allowUnquotedControlChars": "true",
        "mode": "PERMISSIVE",
    })
    items = F.when(valid, parsed)
    return F.struct(items.alias("items"), items.isNotNull().alias("decoded"))


_TIME_PATTERN = r"([0-9]+)" + WS + r"*(minute|hour)s?"


def prep_minutes(instructions) -> Column:
    """max(5, 2 x non-blank pieces between full stops); null text is empty."""
    pieces = F.split(F.coalesce(col_of(instructions), F.lit("")), r"\.", -1)
    steps = F.size(F.filter(pieces, lambda p: ~is_blank(p)))
    return F.greatest(F.lit(5), F.lit(2) * steps).cast("int")


def cook_minutes(instructions) -> Column:
    """Sum of every "<n> minute(s)" and "<n> hour(s)" (hours x 60)."""
    text = F.lower(F.coalesce(col_of(instructions), F.lit("")))
    amounts = F.regexp_extract_all(text, F.lit(_TIME_PATTERN), 1)
    units = F.regexp_extract_all(text, F.lit(_TIME_PATTERN), 2)
    most = F.lit((1 << 63) - 1)  # what is too large for a long counts as the largest long

    def minutes(amount, unit):
        amount = F.coalesce(amount.try_cast("long"), most)
        return F.when(unit == "hour", F.coalesce(F.try_multiply(amount, F.lit(60)), most)).otherwise(amount)

    return F.aggregate(F.zip_with(amounts, units, minutes), F.lit(0).cast("long"),
                       lambda acc, x: F.coalesce(F.try_add(acc, x), most))


def base_minutes(difficulty) -> Column:
    """10, 20 or 30 for easy, medium or hard in any case (not trimmed), else 10."""
    level = F.lower(col_of(difficulty))
    return (F.when(level == "medium", 20).when(level == "hard", 30).otherwise(10)).cast("int")
