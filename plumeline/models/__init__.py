"""Models trained on the readings to impute missing values, forecast CO2 and detect faulty sensors."""
