"""Atomic output replacement using versioned folders and manifests.

New data is written to a new folder, then committed by writing a small manifest:

    output/_versions/00000002.json
    output/v00000001-<random>/...
    output/v00000002-<random>/...

A run that stops before writing the manifest does not affect readers. Data files are never renamed, so commits are
as cheap and safe on an object store as on HDFS. Earlier versions are retained for active readers and for rollback;
`superseded` lists them for external cleanup. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from rosterflow.errors import InputError
from rosterflow.storage.files import HadoopPath, ManagedFolder

Manifest = dict[str, Any]

_VERSION_FOLDER = re.compile(r"v(\d{8})-[0-9a-f]{16}")


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self._root = HadoopPath(spark, path)
        self._manifests = self._root / "_versions"
        self.path = self._root.path
        self._known = 0

    def _manifest(self, version: int) -> HadoopPath:
        return self._manifests / f"{version:08d}.json"

    def _latest_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed.

        Versions are consecutive, so once one is cached, newer ones are found without listing all manifests again.
        """
        if not self._known:
            name = self._manifests.last_name("[0-9]*.json")
            self._known = int(name.removesuffix(".json")) if name else 0
        while self._known and self._manifest(self._known + 1).exists():
            self._known += 1
        return self._known

    def current(self) -> Manifest | None:
        """Return the current version's manifest, or None if nothing has been committed."""
        version = self._latest_number()
        return json.loads(self._manifest(version).read_text()) if version else None

    def require_current(self) -> Manifest:
        manifest = self.current()
        if manifest is None:
            raise InputError(f"nothing has been published to {self.path}")
        return manifest

    @contextmanager
    def staging(self) -> Iterator[ManagedFolder]:
        """Yield an empty staging folder that is not yet visible to readers. It is deleted if the block fails."""
        folder = self._root.new_folder(f"v{self._latest_number() + 1:08d}")
        try:
            yield folder
        except Exception:
            folder.remove()
            raise

    def commit(self, manifest: Manifest) -> Manifest:
        """Commit a manifest as the next version. Fails if it was derived from a `current` result that is now stale."""
        next_version = (manifest.get("version") or self._latest_number()) + 1
        new_manifest = manifest | {"version": next_version}
        self._manifest(next_version).create_text(json.dumps(new_manifest))
        return new_manifest

    @contextmanager
    def replacing(self) -> Iterator[ManagedFolder]:
        """Yield a staging folder for a single-folder output and commit it if the block succeeds."""
        with self.staging() as folder:
            yield folder
        self.commit({"folder": folder.name})

    @contextmanager
    def undone_on_failure(self) -> Iterator[None]:
        """Roll back to the version that was current on entry, if any, when the block fails after a commit."""
        previous_manifest = self.current()
        try:
            yield
        except BaseException:
            if (
                previous_manifest
                and previous_manifest["version"] != self._latest_number()
            ):
                self.commit(previous_manifest | {"version": None})
            raise

    def current_folder(self) -> str:
        return f"{self.path}/{self.require_current()['folder']}"

    def size(self, folders: Iterable[str]) -> int:
        return sum((self._root / folder).size() for folder in folders)

    def superseded(self) -> list[str]:
        """List the data folders that are not used by the current version or an in-progress write."""
        latest_version = self._latest_number()
        manifest_json = json.dumps(self.current())
        folder_matches = filter(
            None, map(_VERSION_FOLDER.fullmatch, self._root.names())
        )
        return [
            f"{self.path}/{match[0]}"
            for match in folder_matches
            if int(match[1]) <= latest_version and match[0] not in manifest_json
        ]
