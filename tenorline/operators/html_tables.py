"""Parse the first HTML table of each stored page into a grid of cell text.

Parsing takes a few projections, with no shuffle and no Python UDFs:

1. One pass over the HTML strips all markup except table tags, which become markers of the form
   ``NUL name,colspan,rowspan>``. Browsers discard NUL characters, so text cannot collide with a marker.
2. The first table outside any ``template`` is extracted. Nested tables are flattened to their text.
3. End tags that match no open element are dropped. The table is then split into sections, rows and
   cells at the markers. Since any marker ends the preceding cell, omitted end tags need no repair.
4. Cells with a colspan or rowspan are copied into the positions they cover, within their own section.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions.html_text import collapse_whitespace, decode_entities
from tenorline.operators.columns import with_column_no_pushdown

# All repeated groups use possessive quantifiers; otherwise long input would overflow the JVM stack.
_VALUE = r"""=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:>|(?:[^>=]++|{_VALUE})*+>?+)"
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = rf"[\s/]*+[^\s/>=]++\s*+(?:{_VALUE})?+"


def _attribute_lookahead(attribute: str) -> str:
    """Build a regex lookahead that captures an attribute's numeric value, if the tag has one."""
    name_pattern = rf"[\s/]*+{attribute}\s*+="
    return rf"""(?=>|(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}\s*+["']?\s*+\+?0*(\d{{1,9}})|)"""


_TABLE_TAG = (
    rf"(/?(?:t(?:[dhr]|able|head|body|foot|emplate)|br|caption)){_NAME_END}"
    rf"{_attribute_lookahead('colspan')}{_attribute_lookahead('rowspan')}{_REST_OF_TAG}"
)
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT = (
    rf"(?<code>script|style){_NAME_END}{_REST_OF_TAG}.*?(?=</\k<code>{_NAME_END}|\z)"
)
_RCDATA_ELEMENT = rf"(?<box>title|textarea){_NAME_END}{_REST_OF_TAG}[^<]*+(?!</\k<box>).*?(?=</\k<box>|\z)"
_OTHER_TAG = rf"/?[a-z]{_REST_OF_TAG}|[!?/][^>]*+>?+"
_ANY_TAG = "|".join([_TABLE_TAG, _COMMENT, _SCRIPT, _RCDATA_ELEMENT, _OTHER_TAG])
# A cell's end tag needs no marker when it is immediately followed by a cell or row tag that closes the cell.
_MARKUP = rf"(?is)<(?:/t[dh]><(?=(?:t[dhr]|/tr){_NAME_END}))?+(?:{_ANY_TAG})"

_TEMPLATE_DEPTH = "greatest(seen.depth + IF(piece LIKE '/%', -1, 1), 0)"

_WITHOUT_TEMPLATES = rf"""
    aggregate(
        split('/>' || marked, r'(?i)\x00(?=/?template,)'),
        struct(0 AS depth, '' AS text),
        (seen, piece) -> struct(
            {_TEMPLATE_DEPTH} AS depth,
            seen.text || IF({_TEMPLATE_DEPTH} = 0, substr(piece, instr(piece, '>') + 1), '') AS text),
        seen -> seen.text)"""

# Whether a fragment ends inside a cell. A mismatched end tag (</th> for <td>, or vice versa) does not close it.
_ENDS_IN_CELL = r"""
    substring_index(piece, chr(0), -1) RLIKE '(?i)^(td|th|caption|/table),'
    OR substring_index(piece, chr(0), -2) RLIKE r'(?is)^(td,.*\x00/th|th,.*\x00/td),'"""

# Nesting depth after a table tag: 0 before the first table and -1 after it. A table that opens
# outside any cell implicitly closes the enclosing table.
_TABLE_DEPTH = """
    CASE WHEN seen.depth < 0 THEN -1
         WHEN piece NOT LIKE '/%' AND (seen.depth = 0 OR seen.in_cell) THEN seen.depth + 1
         WHEN seen.depth = 1 THEN -1
         WHEN piece LIKE '/%' AND seen.depth > 1 THEN seen.depth - 1
         ELSE seen.depth END"""

_FIRST_TABLE = rf"""
    aggregate(
        filter(split({_WITHOUT_TEMPLATES}, r'(?i)\x00(?=/?table,)'), (piece, n) -> n > 0),
        struct(0 AS depth, false AS in_cell, 'tbody,,>' AS text),
        (seen, piece) -> struct(
            {_TABLE_DEPTH} AS depth,
            ({_ENDS_IN_CELL}) AS in_cell,
            seen.text || CASE
                WHEN {_TABLE_DEPTH} = 1 THEN substr(piece, instr(piece, '>') + 1)
                WHEN {_TABLE_DEPTH} > 1 THEN regexp_replace(piece, r'(^|\x00)[^>]*>', '')
                ELSE '' END AS text),
        seen -> IF(seen.depth = 0, NULL, seen.text))"""

# Matches a thead or tfoot up to its own end tag. Content after that tag is an implicit tbody.
_CLOSED_SECTION = r"(?i)(\x00t(head|foot),(?:[^\x00]++|\x00(?!t(?:head|body|foot),|/t\2,))*+)\x00/t\2,"

_SECTIONS = rf"""
    transform(
        flatten(transform(
            split(regexp_replace(marked, r'{_CLOSED_SECTION}', '$1' || chr(0) || 'tbody,'),
                  r'(?i)\x00(?=t(head|body|foot),)'),
            part -> IF(substr(part, 1, 6) RLIKE '(?i)tbody,', split(part, r'(?i)\x00(?=/tbody,)'), array(part)))),
        part -> regexp_replace(part, r'(?i)\x00/(?:thead|tbody|tfoot|caption),[^>]*>', ''))"""

_SECTION_ROWS = r"""
    filter(split(section, r'(?i)\x00(?=/?tr,)'), tr -> tr RLIKE r'(?i)^tr,|\x00t[dh],')"""

# Captures a cell's type (td or th), colspan, rowspan and text. The text continues past mismatched end tags.
_CELL = r"r'(?i)\x00t([dh]),(\d*),(\d*)>([^\x00]*+(?:\x00/t(?!\1)[dh],[^\x00]*+)*+)'"
_NORMALIZED_TEXT = r"""
    IF(contains(text, chr(0)) OR contains(text, '  '),
       regexp_replace(regexp_replace(text, r'\x00[^>]*>', ''), ' +', ' '), text)"""
_CELL_TEXTS = f"""
    transform(transform(regexp_extract_all(tr, {_CELL}, 4), text -> trim({_NORMALIZED_TEXT})),
              text -> IF(text = '', NULL, text))"""

# Maximum spans allowed by the HTML spec. A rowspan of 0 extends to the end of the section.
_MAX_COLSPAN, _MAX_ROWSPAN = 1000, 65534

_ROW_SLOTS = f"""
    flatten(zip_with(
        zip_with({_CELL_TEXTS}, regexp_extract_all(tr, {_CELL}, 3), (text, rowspan) -> struct(
            text AS text,
            CASE rowspan WHEN '' THEN 1 WHEN '0' THEN {_MAX_ROWSPAN} ELSE int(rowspan) END AS reach)),
        regexp_extract_all(tr, {_CELL}, 2),
        (slot, colspan) -> array_repeat(
            slot, IF(colspan IN ('', '0'), 1, least(int(colspan), {_MAX_COLSPAN})))))"""

_ROWSPAN_SLOTS = """
    filter(
        transform(coalesce(try_element_at(grid, -1).slots, array()), (slot, n) -> struct(
            n + 1 AS pos, struct(slot.text AS text, slot.reach - 1 AS reach) AS slot)),
        above -> above.slot.reach > 0)"""

_ROWSPAN_ROWS = f"""
    aggregate(
        {_SECTION_ROWS},
        CAST(array() AS array<struct<tr: string, slots: array<struct<text: string, reach: int>>>>),
        (grid, tr) -> array_append(grid, struct(
            tr AS tr,
            aggregate({_ROWSPAN_SLOTS}, {_ROW_SLOTS},
                      (slots, above) -> array_insert(slots, above.pos, above.slot)) AS slots)),
        grid -> transform(grid, line -> struct(line.tr AS tr, line.slots.text AS cells)))"""

_PLAIN_ROWS = (
    f"transform({_SECTION_ROWS}, tr -> struct(tr AS tr, {_CELL_TEXTS} AS cells))"
)

_COLSPAN_ROWS = (
    f"transform({_SECTION_ROWS}, tr -> struct(tr AS tr, ({_ROW_SLOTS}).text AS cells))"
)

# A row depends on the preceding rows only when its section contains a rowspan.
_GRID = rf"""
    flatten(transform({_SECTIONS}, section -> transform(
        filter(CASE WHEN NOT section RLIKE r'\x00..,(\d|,\d)' THEN {_PLAIN_ROWS}
                    WHEN NOT section RLIKE r'\x00..,\d*,(?!1?>)' THEN {_COLSPAN_ROWS}
                    ELSE {_ROWSPAN_ROWS} END,
               line -> line.tr RLIKE r'(?i)\x00t[dh],'),
        line -> struct(
            substr(section, 1, 6) RLIKE '(?i)thead,' AS in_thead,
            line.tr RLIKE r'(?i)\x00td,' AS has_td,
            line.cells AS cells))))"""

_LEADING_HEADER_ROWS = r"""
    IF(marked RLIKE r'(?i)\x00thead,', 0,
       int(array_position(array_append(grid.has_td, true), true)) - 1)"""

_LABELLED_ROWS = """
    zip_with(grid, array_repeat(true, n_leading), (line, leads) -> struct(
        coalesce(leads, line.in_thead) AS is_header, line.cells AS cells))"""


def _mark_table_tags(html_col: str) -> Column:
    marked_html = F.regexp_replace(
        F.replace(html_col, F.lit("\0")), _MARKUP, "\0$1,$2,$3>"
    )
    return F.regexp_replace(
        F.replace(marked_html, F.lit("\0,,>")), r"(?i)\x00/?br,[^>]*>", " "
    )


def parse_first_table(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``table_rows``, an array of ``(is_header, cells)``, or null if there is no table.

    Header rows are the rows in ``thead`` or, if there is none, the leading rows without a ``td``.
    """
    first_table = collapse_whitespace(decode_entities(F.expr(_FIRST_TABLE)))
    grids = (
        pages.withColumn("marked", _mark_table_tags("html"))
        .withColumn("marked", first_table)
        .withColumn("grid", F.expr(_GRID))
        .withColumn("n_leading", F.expr(_LEADING_HEADER_ROWS))
    )
    tables = with_column_no_pushdown(grids, "table_rows", F.expr(_LABELLED_ROWS))
    return tables.drop("html", "marked", "grid", "n_leading")


def extract_table_rows(captures: DataFrame) -> DataFrame:
    """Explode each capture's first table into rows, numbered in document order and including the footer."""
    return (
        parse_first_table(captures.select("capture_id", "html"))
        .selectExpr("capture_id", "posexplode(table_rows) AS (table_row, line)")
        .select("capture_id", "table_row", "line.is_header", "line.cells")
    )
