"""File system access from Python tasks, for files that Spark's built-in writers can't produce."""

from __future__ import annotations

from urllib.parse import quote

# Maps Hadoop URI schemes to their pyarrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to a URI for ``pyarrow.fs.FileSystem.from_uri``.

    Raises ``ValueError`` for unsupported schemes, so call it before starting a job to fail fast.
    """
    scheme, _, remainder = path.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Python tasks can't open {path}; use one of {', '.join(_ARROW_SCHEMES)}."
        )
    authority, _, relative_path = remainder.removeprefix("//").partition("/")
    return f"{_ARROW_SCHEMES[scheme]}://{authority}/{quote(relative_path)}"
