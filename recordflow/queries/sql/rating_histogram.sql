-- uses: histograms
SELECT bin, bin_low, bin_high, total AS ratings FROM histograms WHERE measure = 'rating'
