"""``manifest.json``: the list through which a browser, which cannot list folders, finds every file of some outputs."""

from collections.abc import Iterable

from panelspark.errors import PanelError
from panelspark.sources.folders import Folder

MANIFEST_FILE = "manifest.json"


def write_manifest(folder: Folder, outputs: Iterable[str]) -> None:
    """Write a manifest listing each committed output's files in read order, with paths relative to the folder."""
    folder.publish_json(
        MANIFEST_FILE, {"outputs": {name: folder.files_of(name) for name in outputs}}
    )


def read_manifest(folder: Folder) -> dict[str, list[str]]:
    """Return the files of each output. Raise ``PanelError`` if the manifest or any listed file is missing."""
    if not folder.has(MANIFEST_FILE):
        raise PanelError(f"{folder.path} is not complete: it has no {MANIFEST_FILE}")
    outputs = folder.read_json(MANIFEST_FILE)["outputs"]
    for name, part_files in outputs.items():
        for part_file in part_files:
            if not folder.has(part_file):
                raise PanelError(
                    f"{folder.path_of(part_file)} is missing from the output {name}"
                )
    return outputs
