"""Models built on filing data: purposes, entity resolution, parties, loyalty, segmentation, topics and forecasting."""
