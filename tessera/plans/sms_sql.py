"""Reference SQL (DuckDB dialect) for the message job."""

from __future__ import annotations

SMS_LOAD = "SELECT id, text, label FROM sms WHERE id IS NOT NULL AND label IS NOT NULL"
