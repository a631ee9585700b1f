"""Raw exports: declared schemas, readers, cleaning, quarantine and writers."""

from hydrolens.sources.clean import (
    access_long,
    clean_access,
    clean_billing,
    clean_fin_service,
    clean_national_budget,
    clean_production,
    clean_sanitation_service,
    clean_water_service,
    quarantine_billing,
    quarantine_production,
    searchable_view,
    with_calendar,
)
from hydrolens.sources.readers import (
    folder_values,
    fresh_table_path,
    output_root,
    read_csv_export,
    read_raw,
    read_table,
    table_path,
    table_pattern,
    write_table,
)
from hydrolens.sources.schemas import DATA_TABLES, RAW_SCHEMAS

__all__ = [
    "DATA_TABLES", "RAW_SCHEMAS", "access_long", "clean_access", "clean_billing",
    "clean_fin_service", "clean_national_budget", "clean_production",
    "clean_sanitation_service", "clean_water_service", "folder_values", "fresh_table_path",
    "output_root", "quarantine_billing", "read_csv_export", "quarantine_production", "read_raw",
    "read_table", "searchable_view", "table_path", "table_pattern", "with_calendar", "write_table",
]
