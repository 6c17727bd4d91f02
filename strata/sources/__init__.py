"""Reading, landing and registering tables.

Every writer here replaces a whole dated folder: re-running a day never appends to
it and never leaves files of an earlier run behind, even when the new result is
empty.
"""

from strata.sources.files import (dated_path, dated_scan, land_dated, read_table,
                                  recursive_scan, replace_folder, write_and_read_back)

__all__ = ["dated_path", "dated_scan", "land_dated", "read_table", "recursive_scan",
           "replace_folder", "write_and_read_back"]
