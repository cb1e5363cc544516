"""JSON parsing that takes a text only if it is one JSON value and nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragtables.functions.text import let

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict(text: Column, value_type: str) -> Column:
    """``text`` as a value of ``value_type`` (an array or map), else null.

    The parser stops after the first value. So the text is first read as an item of a list that ends with the text's own digest: whatever
    follows the value breaks that list, or keeps the digest from being its second and last item.
    """
    def read(t: Column, digest: Column) -> Column:
        both = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), digest, F.lit('"]')), "array<string>", STRICT)
        followed = let(both, lambda items: (F.size(items) == 2) & (F.get(items, 1) == digest))
        return F.when(followed, F.from_json(t, value_type, STRICT))

    # Texts can be long and costly to make, so each step is taken once.
    return let(text, lambda t: let(F.md5(t.cast("binary")), lambda digest: read(t, digest)))
