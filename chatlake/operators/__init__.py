"""Lazy DataFrame -> DataFrame operators over the message tables.

Analyses take a `by` list of grouping columns: `["export_id"]` analyses each
chat export, `["export_id", "sender"]` every sender of every export in one
pass, `["chat_id"]` a chat's whole history, and `[]` the whole store.
"""
