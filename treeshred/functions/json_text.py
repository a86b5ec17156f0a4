"""Column functions over raw JSON text: scope, strict validity, one-line form, repairs.

Everything here is a built-in Spark expression (regular expressions, md5,
variant parsing), so validation and repair run inside whole-stage code
generation on the executors, one document per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's four white-space characters (RFC 8259, section 2).
JSON_WS = "[ \\t\\n\\r]"


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Text before the last '/', '' when there is none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def in_scope(path: Column, suffix: str = ".json") -> Column:
    """The file name ends with `suffix`, case-sensitive."""
    return file_name(path).endswith(suffix)


def _strict_parse(content: Column) -> Column:
    # Spark's variant parser rejects NaN, Infinity, repeated keys, leading
    # zeros, comments and a byte-order mark, but stops after the first value.
    # Wrapping the text as the first element of a two-element array whose
    # second element is the text's own digest turns any trailing text into a
    # parse error or a wrong second element.
    digest = F.md5(content)
    wrapped = F.concat(F.lit("["), content, F.lit(',"'), digest, F.lit('"]'))
    return F.try_parse_json(wrapped)


#: Spark's variants hold at most 128 MiB, and a text takes up to four times its size as
#: one. Larger texts are judged in parts of at most this many bytes.
VARIANT_SAFE_BYTES = 32 * 1024 * 1024

#: Objects and arrays may be nested this deep, as in Spark's own JSON readers.
MAX_NESTING = 1000


def is_json_by_tokens(content: Column) -> Column:
    """True when `content` is exactly one JSON value, for texts of any size.

    Spark's streaming JSON functions read the whole text without building it. They
    also accept quotes of the wrong kind and control characters in strings, so those
    are looked for first. Repeated keys go unnoticed; see repeats_no_key().
    """
    digest = F.md5(content)
    wrapped = F.concat(F.lit("["), content, F.lit(',"'), digest, F.lit('"]'))
    unescaped = F.regexp_replace(content, r"\\[^\x00-\x1F]", "")
    outside_strings = F.regexp_replace(unescaped, r'"[^"\x00-\x1F]*+"', "")
    return F.coalesce(
        ~outside_strings.rlike("['\"]")
        & (F.json_array_length(wrapped) == 2)
        & (F.get_json_object(wrapped, "$[1]") == digest),
        F.lit(False),
    )


def repeats_no_key(content: Column, part_bytes: int = VARIANT_SAFE_BYTES) -> Column:
    """True when no object in the JSON text `content` has a key twice, for texts of any size.

    Objects and arrays above `part_bytes` are opened, level by level, until every part
    is small enough for the variant parser, which rejects repeated keys.
    """
    # Opened strings lose their quotes. A sign before each one that starts like an object
    # or array keeps them apart from real ones; a quote before a brace always opens a string.
    marked = F.regexp_replace(content, r'(?<!\\)"(?= *[{\[])', r'"\\u0001')

    broken = F.array(F.lit("{"))

    def judged(nested: Column) -> Column:
        """The values still too large to judge, or a broken one if a smaller one repeats a key."""
        small_is_fine = F.forall(nested, lambda v: (F.octet_length(v) > part_bytes) | F.try_parse_json(v).isNotNull())
        return F.when(small_is_fine, F.filter(nested, lambda v: F.octet_length(v) > part_bytes)).otherwise(broken)

    def nested_in(values: Column) -> Column:
        nested = F.filter(values, lambda v: v.rlike(r"^\s*[{\[]"))
        return F.transform(F.array(nested), judged)[0]

    def of_object(fields: Column) -> Column:
        repeated = F.size(F.array_distinct(F.map_keys(fields))) < F.size(fields)
        return F.when(repeated, broken).otherwise(nested_in(F.map_values(fields)))

    def opened(part: Column) -> Column:
        return (
            F.when(F.octet_length(part) <= part_bytes, F.array(part))
            .when(part.rlike(r"^\s*\["), nested_in(F.from_json(part, "array<string>")))
            .otherwise(F.transform(F.array(F.from_json(part, "map<string,string>")), of_object)[0])
        )

    def one_level(parts: Column, _: Column) -> Column:
        large = F.exists(parts, lambda p: F.octet_length(p) > part_bytes)
        return F.when(large, F.flatten(F.transform(parts, opened))).otherwise(parts)

    parts = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_NESTING)), F.array(marked), one_level)
    return F.forall(parts, lambda p: F.try_parse_json(p).isNotNull())


def is_strict_json(content: Column) -> Column:
    """True when `content` is exactly one RFC 8259 JSON value, white space around allowed."""
    second = F.try_variant_get(_strict_parse(content), "$[1]", "string")
    return F.when(
        F.octet_length(content) > VARIANT_SAFE_BYTES, is_json_by_tokens(content) & repeats_no_key(content)
    ).otherwise(F.coalesce(second == F.md5(content), F.lit(False)))


def json_status(content: Column) -> Column:
    """'object' for a valid JSON object, else the reason it cannot be ingested.

    'empty' (nothing but white space), 'not_an_object' (valid JSON of another
    kind) or 'malformed' (anything else, including trailing text).
    """
    valid = is_strict_json(content)
    return (
        F.when(content.rlike(r"^\s*$"), F.lit("empty"))
        .when(valid & content.rlike(f"^{JSON_WS}*\\{{"), F.lit("object"))
        .when(valid, F.lit("not_an_object"))
        .otherwise(F.lit("malformed"))
    )


def one_line(content: Column) -> Column:
    """Valid JSON text rewritten without line breaks.

    A raw line break can only occur between tokens in valid JSON (strings may
    not contain one), so removing each break with the blanks around it keeps
    every token and never joins two of them.
    """
    joined = F.regexp_replace(content, f"[ \\t]*[\\r\\n]{JSON_WS}*", "")
    return F.regexp_replace(joined, f"^{JSON_WS}+|{JSON_WS}+$", "")


# --------------------------------------------------------------------------
# Repairs
# --------------------------------------------------------------------------

# A JSON number (RFC 8259): optional minus, no leading zero, optional fraction
# and exponent.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _at_most(limit: str) -> str:
    """Regex for digit strings of len(limit) digits that are <= limit."""
    parts = []
    for i, digit in enumerate(limit):
        d = int(digit)
        if d > 0:
            low = "0" if i else "1"
            if d - 1 >= int(low):
                rest = len(limit) - i - 1
                parts.append(
                    f"{limit[:i]}[{low}-{d - 1}]" + (f"[0-9]{{{rest}}}" if rest else "")
                )
    parts.append(limit)
    return "(?:" + "|".join(parts) + ")"


def _integer_in_64_bits() -> str:
    # Up to 18 digits always fit; 19 digits are compared with the bounds.
    positive = f"(?:0|[1-9][0-9]{{0,17}}|{_at_most(str(2**63 - 1))})"
    negative = f"-(?:0|[1-9][0-9]{{0,17}}|{_at_most(str(2**63))})"
    return f"(?:{negative}|{positive})"


JSON_INT64 = _integer_in_64_bits()


def _quote_regex(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _quote_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


@dataclass(frozen=True)
class RepairRule:
    """One text repair of a valid JSON document.

    kind 'rename_key': an object key equal to `key` becomes `replacement`.
    kind 'unquote_number': a string value under `key` whose whole text is a
    JSON number (an integer within 64 bits for value_type 'long') becomes
    that number. Both act at any depth and only on keys: a value that merely
    contains the key text is left alone.
    """

    rule_id: int
    kind: str
    key: str
    replacement: str | None = None
    value_type: str | None = None

    @property
    def pattern(self) -> str:
        # In valid JSON, '{' or ',' followed by a string and ':' is always an
        # object key, never text inside a string (a quote there is escaped).
        key = f'"{_quote_regex(self.key)}"'
        if self.kind == "rename_key":
            return f"([{{,]{JSON_WS}*){key}({JSON_WS}*:)"
        if self.kind == "unquote_number":
            number = JSON_INT64 if self.value_type == "long" else JSON_NUMBER
            return f'([{{,]{JSON_WS}*{key}{JSON_WS}*:{JSON_WS}*)"({number})"'
        raise ValueError(f"unknown repair kind {self.kind!r}")

    @property
    def template(self) -> str:
        if self.kind == "rename_key":
            return f'$1"{_quote_replacement(self.replacement or "")}"$2'
        return "$1$2"

    def count(self, text: Column) -> Column:
        """Number of places the rule changes in `text`."""
        return F.regexp_count(text, F.lit(self.pattern)).cast("long")

    def apply(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.pattern), F.lit(self.template))

    def repaired_values(self, text: Column) -> Column:
        """The number texts an unquote rule would unquote, as array<string>."""
        return F.regexp_extract_all(text, F.lit(self.pattern), F.lit(2))


def rules_from_rows(rows) -> tuple[list[RepairRule], tuple[str, ...]]:
    """Text repairs (by rule_id) and null tokens from rows of a rule table."""
    repairs = sorted(
        (
            RepairRule(
                rule_id=int(r["rule_id"]),
                kind=r["rule_kind"],
                key=r["json_key"],
                replacement=r["replacement"],
                value_type=r["value_type"],
            )
            for r in rows
            if r["rule_kind"] in ("rename_key", "unquote_number")
        ),
        key=lambda rule: rule.rule_id,
    )
    tokens = tuple(
        sorted({r["replacement"].lower() for r in rows if r["rule_kind"] == "null_token"})
    )
    return repairs, tokens


def top_level_long(text: Column, key: str = "id") -> Column:
    """The document's top-level `key` when it is a JSON integer within 64 bits.

    Spark's JSON reader takes a long only from an integer token, so strings,
    fractions and out-of-range numbers give null.
    """
    return F.from_json(text, f"`{key}` BIGINT").getField(key)
