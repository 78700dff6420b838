"""The gazetteer: the five reference tables used for geocoding, and the jobs that build and maintain them."""
