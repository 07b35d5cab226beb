"""Build load plans from schedules, manifests, data dictionary sheets and catalogs."""
