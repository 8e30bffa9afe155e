"""Studies of the correlation between crime and education. Each table is a chart-ready dataset."""
