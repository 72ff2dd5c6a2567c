"""Data sources and sinks: publisher sites, ZIP archives, the landing folder and warehouse tables."""
