"""Clean hourly carbon monoxide readings, bin them into risk bands and train band classifiers."""
