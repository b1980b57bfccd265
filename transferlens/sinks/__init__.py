"""Writers for published reports and run manifests."""
