"""The warehouse model: silver tables are cleaned into gold tables, which feed five dimensions and two fact tables."""
