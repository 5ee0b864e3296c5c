"""File formats and the reader/writer options needed for a lossless round trip."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


CSV = FileFormat(
    "csv",
    {
        "header": "false",
        # Escape quotes by doubling them (RFC 4180), so backslashes are treated literally.
        "escape": '"',
        # With the default value, the reader drops NUL characters in quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
        # Multiline CSV files are not splittable, so limit their size.
        "maxRecordsPerFile": "2000000",
    },
)

JSON_LINES = FileFormat(
    "json",
    {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
    },
)
