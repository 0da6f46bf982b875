"""Tests for listing files in a landing folder."""

from pathlib import Path
from unittest.mock import patch

from py4j.java_gateway import JavaMember
from pyspark.sql import functions as F

from tallyhouse.schemas import LANDED_FILES
from tallyhouse.sources.landing import register_path
from tallyhouse.warehouse import Warehouse
from tests.support import to_sorted_tuples


def store(folder: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


def test_listing_avoids_per_file_jvm_calls(spark, tmp_path):
    call_counts = []
    for num_files in (40, 440):
        folder = store(
            tmp_path / f"in{num_files}", {f"{i}/a.csv": "a" for i in range(num_files)}
        )
        with patch.object(
            JavaMember, "__call__", autospec=True, side_effect=JavaMember.__call__
        ) as jvm_spy:
            assert (
                register_path(
                    Warehouse(spark, tmp_path / f"out{num_files}"), folder, 0
                ).count()
                == num_files
            )
        call_counts.append(jvm_spy.call_count)
    assert call_counts[1] - call_counts[0] < 200


def test_lists_empty_files_and_special_character_paths_once_with_mtime(
    warehouse, tmp_path
):
    visible_files = {
        "a b+%20é.csv": "a",
        "x=1/[c]{d}#?.csv": "a",
        "deep/er/e +%41[f].csv": "",
        "empty.csv": "",
    }
    folder = store(
        tmp_path / "in [1]",
        visible_files | {".hidden": "a", "_metadata": "a", "_drafts/a.csv": "a"},
    )
    register_path(warehouse, folder, 0)
    files_df = warehouse.read(LANDED_FILES).select("path", F.unix_millis("landed_at"))
    paths = [Path(folder, name) for name in visible_files]
    assert to_sorted_tuples(files_df) == sorted(
        (f"file:{path}", path.stat().st_mtime_ns // 10**6) for path in paths
    )
