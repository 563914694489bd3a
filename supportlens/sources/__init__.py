"""Scans and sinks: Parquet tables, CSV exports, file trees and record files."""
