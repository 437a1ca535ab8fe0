"""Readers for the stored tables and for raw export files."""

from chatlake.sources.tables import (
    CHAT_EXPORTS_SCHEMA,
    CHAT_MESSAGES_SCHEMA,
    EXPORT_LINES_SCHEMA,
    STOP_WORDS_SCHEMA,
    read_chat_exports,
    read_chat_messages,
    read_export_lines,
    read_stop_words_table,
    table_path,
)
from chatlake.sources.files import read_export_files

__all__ = [
    "CHAT_EXPORTS_SCHEMA",
    "CHAT_MESSAGES_SCHEMA",
    "EXPORT_LINES_SCHEMA",
    "STOP_WORDS_SCHEMA",
    "read_chat_exports",
    "read_chat_messages",
    "read_export_lines",
    "read_stop_words_table",
    "read_export_files",
    "table_path",
]
