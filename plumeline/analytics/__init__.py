"""Reports beyond the published KPIs, covering cities, stations, locations and run requests."""
