"""Jobs over a folder of raw exports: single models, reports and writes."""
