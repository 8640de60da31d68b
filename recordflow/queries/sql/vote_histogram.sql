-- uses: histograms
SELECT bin, bin_low, bin_high, total AS films FROM histograms WHERE measure = 'vote'
