"""Reports and jobs for IoT sensor readings: battery level, CO2, temperature and humidity."""
