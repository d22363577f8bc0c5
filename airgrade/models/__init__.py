"""Random forests that predict risk bands: features, fitting, tuning, storage and scoring."""
