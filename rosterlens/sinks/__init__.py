"""CSV and XLSX writers. Executors write all files, and existing files are never overwritten."""
