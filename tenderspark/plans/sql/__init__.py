"""What the ready-made queries return, stated a second time in DuckDB SQL, so that tests can compare the two.

Each file holds one ``SELECT`` over the stored tables. It may also select from the other files by name.
"""

import re
from importlib.resources import files

from tenderspark.functions.text import WHITE_SPACE


def build_statement(name: str) -> str:
    """The SQL of one file as a complete statement, with the files it selects from as common table expressions."""
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        source = files(__name__) / f"{part}.sql"
        if part not in parts and source.is_file():
            text = source.read_text(encoding="utf-8")
            for used in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
                include(used)
            parts[part] = text.replace("$space", f"'{WHITE_SPACE}'")

    include(name)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
        + f"\nSELECT * FROM {name}"
    )
