"""CSV exports. Each query writes its files, reads them back and returns their contents."""
