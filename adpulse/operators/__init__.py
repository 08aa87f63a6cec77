"""Table-level operators: funnels, dictionary lookups, tagging and profiles, geo cells,
connected components and identity resolution, approximate reach, and audience models."""
