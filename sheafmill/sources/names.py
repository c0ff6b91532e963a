"""Three-part catalog names, SQL quoting and unique name generation."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame

DEFAULT_CATALOG = "spark_catalog"
DEFAULT_SCHEMA = "demo"


def unique_name(prefix: str) -> str:
    """Return `prefix` with a random suffix that makes it unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def quote_name(*parts: str) -> str:
    """Return a dotted SQL identifier with every part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_text(text: str) -> str:
    """Return `text` as a SQL string literal, escaped to prevent `${variable}` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


class QualifiedName(NamedTuple):
    """The fully qualified name of a table or function, lowercased to match the catalog."""

    catalog: str
    schema: str
    name: str

    @classmethod
    def parse(
        cls, text: str, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
    ) -> "QualifiedName":
        """Parse a one-, two- or three-part name, filling in missing parts from the defaults.

        Parts are also used as folder names, so only letters, digits and underscores are allowed.
        """
        explicit_parts = [part.strip("`") for part in text.split(".")]
        parts = [catalog, schema][: max(0, 3 - len(explicit_parts))] + explicit_parts
        if len(parts) != 3 or not all(
            re.fullmatch(r"\w+", part, re.ASCII) for part in parts
        ):
            raise ValueError(f"Not a [catalog.][schema.]name: {'.'.join(parts)!r}")
        return cls(*(part.lower() for part in parts))

    @property
    def sql(self) -> str:
        return quote_name(*self)

    def spellings(self) -> list[str]:
        """Return the fully qualified, schema-qualified and unqualified forms of the name."""
        return [".".join(self[start:]) for start in range(3)]

    def __str__(self) -> str:
        return ".".join(self)
