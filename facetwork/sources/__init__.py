"""Sources and sinks: raw tables, documents, exports, file loads and upserts."""
