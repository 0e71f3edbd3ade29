"""DuckDB SQL over the silver tables that gives the expected result of an export round trip."""

EXPORTED_APPOINTMENTS = "SELECT nullif(COLUMNS(*), '') FROM appointments"
