"""Named jobs: each reads the inventory tables under a folder and returns the
result of one migration question as a DataFrame."""
