"""Fault injection that simulates an application crash partway through a job's writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillwork.sources.folders import Folder


@contextmanager
def stopped_at(
    is_doomed: Callable[[str], bool], published: bool = False
) -> Iterator[None]:
    """Inject a failure once the files for a path matching ``is_doomed`` are written, and expect the block to raise.

    The failure occurs after the files are published if ``published`` is true, and before otherwise.
    """
    original_rename = Folder.rename

    def rename_with_failure(source: Folder, target: Folder) -> None:
        should_fail = is_doomed(target.path)
        if published or not should_fail:
            original_rename(source, target)
        if should_fail:
            raise OSError("power cut")

    with patch.object(Folder, "rename", rename_with_failure), pytest.raises(
        Exception, match="power cut"
    ):
        yield
