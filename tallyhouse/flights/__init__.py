"""Flight departures and their delays in minutes. Times are MMddHHmm, without a year."""
