"""Fault injection for warehouse writes, used to test recovery on rerun."""

from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import Table


class Outage(Exception):
    """A simulated failure injected by a test."""


def fail_once(
    warehouse: Warehouse, method_name: str, table: Table, after_writing: bool = False
) -> None:
    """Patch a write method to raise on its next call for ``table``, either before or after writing."""
    original_write = getattr(warehouse, method_name)

    def failing_write(target, *args, **kwargs):
        if target is not table:
            return original_write(target, *args, **kwargs)
        setattr(warehouse, method_name, original_write)
        if after_writing:
            original_write(target, *args, **kwargs)
        raise Outage(table.name)

    setattr(warehouse, method_name, failing_write)
