"""Models that build on the KPIs: segmentation, price factors, no-show risk, quote acceptance and demand."""
