"""Find warehouse folders that are no longer needed.

Deletion is left to the owner, who knows how long readers run and what must be retained.
"""

from therapyflow.jobs.publishing import get_publications
from therapyflow.sources import by_patient, schemas
from therapyflow.sources.files import SUPERSEDED_MARKER, Location
from therapyflow.sources.warehouse import REPLACED_TABLES, Warehouse
from therapyflow.streaming.jobs import LIVE_KEYS, get_live_table


def find_superseded_folders(warehouse: Warehouse) -> list[Location]:
    """Return incomplete writes and versions that no table or published refresh still references.

    Call this only while no job is running.
    """
    root, folders = warehouse.root, []
    for name in ["exports", *schemas.TABLES, *schemas.VERSIONED_TABLES]:
        superseded_dir = root / name / SUPERSEDED_MARKER
        folders += [superseded_dir / entry for entry in superseded_dir.names()]
    publications = get_publications(warehouse).values()
    for name in filter(warehouse.exists, [*REPLACED_TABLES, by_patient.TABLE]):
        table = warehouse.versioned(name)
        referenced = {version for version, _ in warehouse.folders(name)}
        referenced.update(
            *(tables[name]["versions"] for tables in publications if name in tables)
        )
        folders += [
            table.folder(version)
            for version in table.versions()[:-1]
            if version not in referenced
        ]
    for live_table in (get_live_table(warehouse, name) for name in LIVE_KEYS):
        folders += map(live_table.table.folder, live_table.superseded_versions())
    return folders
