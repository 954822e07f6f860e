"""The supported file formats, with the options under which values survive writing and reading.

Two losses are the formats' own. CSV gives empty text back as null, and ORC moves a timestamp within the
last second of 1969 forward by one second.
"""

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "orc": {},
}
FILE_FORMATS = tuple(_WRITE_OPTIONS)


def require_format(file_format: str) -> str:
    """Return ``file_format``, raising ``ValueError`` if it is unsupported."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unsupported file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
        )
    return file_format


def get_write_options(file_format: str) -> dict[str, str]:
    """Return writer options that preserve surrounding whitespace, quotes, line breaks and microseconds."""
    return dict(_WRITE_OPTIONS[require_format(file_format)])


def get_read_options(file_format: str) -> dict[str, str]:
    """Return reader options for files written with ``get_write_options``."""
    if require_format(file_format) == "csv":
        return {**_CSV_OPTIONS, "lineSep": "\n", "multiLine": "true"}
    return {}
