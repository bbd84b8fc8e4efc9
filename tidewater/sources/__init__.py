"""Record streams, file scans and small relations."""
