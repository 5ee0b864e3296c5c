"""Plain file exports at stable paths, readable by downstream systems without this library."""

import posixpath
import uuid

from pyspark.sql import DataFrame

from orderloom.sources.folders import Folder
from orderloom.sources.formats import FileFormat

# Sibling directory for staged and replaced exports. Readers ignore names with a leading underscore.
ARCHIVE_DIR = "_archive"

_MARKER_FILE = "_EXPORT"


def write_export(df: DataFrame, path: str, file_format: FileFormat) -> DataFrame:
    """Overwrite the export at ``path`` with ``df`` and return a DataFrame that reads the written files.

    Files are staged and then renamed into place, so a job that fails while writing leaves the previous export
    intact. The replaced export is archived, not deleted. A directory without the export marker is never modified.
    """
    parent_path, name = posixpath.split(path.rstrip("/"))
    parent = Folder(df.sparkSession, parent_path or ".")
    if parent.has(name) and not parent.has(f"{name}/{_MARKER_FILE}"):
        raise FileExistsError(f"{path} exists and is not an earlier export.")
    staging_dir = f"{ARCHIVE_DIR}/{name}-{uuid.uuid4().hex}"
    df.write.options(**file_format.options).save(
        parent.path_of(staging_dir), file_format.name
    )
    parent.create_text(f"{staging_dir}/{_MARKER_FILE}", "")
    if parent.has(name):
        parent.rename(name, f"{staging_dir}-replaced")
    parent.rename(staging_dir, name)
    return df.sparkSession.read.load(
        path, file_format.name, df.schema, **file_format.options
    )
