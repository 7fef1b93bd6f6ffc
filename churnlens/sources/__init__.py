"""Table readers, workbook decoding and partitioned storage."""
