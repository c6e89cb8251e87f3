"""HTML entity decoding and whitespace normalization."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName

# Spark map lookups are linear scans, so the most common entities go first.
_NAMED_ENTITIES = {
    f"&{name}": html5[name] for name in ("nbsp;", "amp;", "quot;", "lt;", "gt;", *html5)
}
_UNTERMINATED_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_TOKEN_PATTERN = rf"[^&]++|&#\d++;?|&#[xX]\p{{XDigit}}++;?|&\p{{Alnum}}++;|&(?:{'|'.join(_UNTERMINATED_ENTITY_NAMES)})?"

# Browsers decode entities for the control codes 128 to 159 as Windows-1252.
_CONTROL_CODES = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def decode_entities(text: ColumnOrName) -> Column:
    """Decode named and numeric HTML entities. Unknown named entities are left unchanged."""
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            F.when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(
                token.startswith("&"),
                F.coalesce(F.try_element_at(entity_map, token), token),
            )
            .otherwise(token)
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), decode_token),
        "",
    )


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, r"^&#[xX]?0*(\p{XDigit}{1,7});?\z", 1)
    code_point = (
        F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return F.when(
        code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
        F.translate(character, _CONTROL_CODES, _WINDOWS_1252),
    ).otherwise(_REPLACEMENT_CHARACTER)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace, including non-breaking spaces, with a single space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")
